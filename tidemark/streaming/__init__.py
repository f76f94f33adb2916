"""Structured Streaming jobs: order upserts, daily intake, line dedupe and
the landing-area file stream."""
