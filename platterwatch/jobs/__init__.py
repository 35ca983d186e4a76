"""Batch jobs that publish messages, write reports and maintain tables."""
