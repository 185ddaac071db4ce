"""Back-office reports built on the typed tables."""
