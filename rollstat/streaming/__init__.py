"""Structured Streaming jobs: the live and socket window jobs, the event-time mode,
the streaming hourly rollup, the stream archive and the wall-clock job."""
