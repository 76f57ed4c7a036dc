"""Models trained on scraped text: form detection, document clustering and entity tagging."""
