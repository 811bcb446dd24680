"""reeltag.operators."""
