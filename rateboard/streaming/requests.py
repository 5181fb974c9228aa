"""Streaming jobs for the request logs. Each micro-batch reuses the batch job's logic."""

from rateboard.jobs.markups import merge_requests
from rateboard.jobs.promotions import apply_in_order
from rateboard.streaming.runner import StreamJob

# Markup requests may arrive in any order.
MARKUPS_JOB = StreamJob("markups", "markup_requests", merge_requests)
# A toggle depends on all earlier requests, so a late request takes effect when it arrives.
PROMOTIONS_JOB = StreamJob("promotions", "promo_requests", apply_in_order)
