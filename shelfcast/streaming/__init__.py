"""Structured Streaming jobs that update output tables incrementally as reports arrive.

Reports can arrive months late and must still be processed, so no job sets a watermark.
"""
