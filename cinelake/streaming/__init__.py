"""Structured Streaming jobs: publishing landed pages, consuming the topic, scoring synopses."""
