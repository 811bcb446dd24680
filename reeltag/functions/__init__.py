"""reeltag.functions."""
