"""Batch operators over the post, hashtag, link, topic and log tables."""
