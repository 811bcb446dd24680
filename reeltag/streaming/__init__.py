"""reeltag.streaming."""
