"""Batch jobs that write to tables and topics, and the invoice pipelines that chain them with a streaming job."""
