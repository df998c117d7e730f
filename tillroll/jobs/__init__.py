"""Batch jobs that read and write the stored tables under one home folder."""
