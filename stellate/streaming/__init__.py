"""Daily rollups and incidents with their weather from streams, exact for any split into micro-batches."""

from stellate.streaming.first_arrival import (
    FirstArrivalState,
    first_arrivals,
    start_first_arrival_stream,
    write_partial_batch,
)

__all__ = [
    
    "FirstArrivalState", "first_arrivals", "write_partial_batch", "start_first_arrival_stream",
    
]
