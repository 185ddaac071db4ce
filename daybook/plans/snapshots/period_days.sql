SELECT range::DATE AS day FROM range(DATE '2026-02-17', DATE '2026-03-09', INTERVAL 1 DAY)
