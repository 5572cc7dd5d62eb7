"""End-to-end pipelines: account summary, customer document, publishing."""
