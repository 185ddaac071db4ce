"""Row-preserving type casting: tolerant casts, null policies and per-row error lists."""
