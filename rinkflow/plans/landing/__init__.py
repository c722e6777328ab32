"""Landing layer: build requests, then fetch, archive and quarantine responses."""
