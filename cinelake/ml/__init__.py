"""Genre classification from a title's text, on MLlib."""
