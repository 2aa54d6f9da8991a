"""End-to-end jobs: validate the arguments, read the input, compute and write the result."""
