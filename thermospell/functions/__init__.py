"""Small, pure column expressions that do not trigger a shuffle."""
