"""reeltag.sources."""
