"""End-to-end batch jobs that read from an input location and save their output."""
