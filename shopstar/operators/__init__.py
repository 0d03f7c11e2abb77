"""DataFrame -> DataFrame building blocks. None of them triggers a job."""
