"""End-to-end jobs that read source data, run the operators and write or publish the results."""
