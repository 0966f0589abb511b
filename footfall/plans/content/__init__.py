"""Content analytics for posts, authors and likes."""
