"""Promotional banners and the requests that post and toggle them."""
