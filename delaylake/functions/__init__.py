"""Column expressions shared by the jobs. Nothing here triggers a Spark job."""
