"""Structured Streaming and incremental jobs: partition-upsert stores, the
clean bar and session streams, the incremental session refresh and the
per-run early-stop and publish-gate streams."""
