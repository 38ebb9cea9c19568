"""Structured Streaming jobs: landing tables read as file streams, merged per micro-batch."""
