"""DataFrame operators over node, link and design tables."""
