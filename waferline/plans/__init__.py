"""End-to-end batch jobs: the daily ETL and the warehouse load."""
