"""Continuous ingest of landing trip rows with Structured Streaming."""

__all__ = [
    
    
]
