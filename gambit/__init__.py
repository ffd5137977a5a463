"""gambit: Spark jobs over chess-game archives and commentary text.

The package turns raw PGN archive lines (or exported game records) into typed
game tables and computes outcome statistics, player rates, game-length
distributions and word frequencies with Spark's built-in DataFrame
expressions, so every job runs distributed and inside whole-stage code
generation.

Layout:
    functions  Column-level helpers (patterns, tag values, labels, formats).
    operators  DataFrame-to-DataFrame building blocks (carry-forward,
               game segmentation, tokenizers, grouped tallies).
    sources    Readers and writers (archive tables, text folders, PGN and
               key/value text output, game exports).
    plans      End-to-end jobs and reports, plus table-level entry points.
    streaming  Incremental and streaming versions of the ingest and jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
