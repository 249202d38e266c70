"""End-to-end training jobs that read input files and produce a saved model and a report."""
