"""Jobs that chain operators to read inputs and publish files, tables and models."""
