"""End-to-end export jobs that read a source and write files to an output folder."""
