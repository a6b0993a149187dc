"""DataFrame-to-DataFrame operators over the fab's feeds and facts."""
