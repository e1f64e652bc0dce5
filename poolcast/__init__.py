"""poolcast: Spark jobs for a tournament prediction pool.

The pool's raw inputs (a hand-kept fixture sheet, landed competition-feed
fetches, per-match result documents and six form tabs of picks) are turned
into validated base tables (teams, matches, participants, predictions), then
scored into a leaderboard and a family of reports. Every step is a DataFrame
transformation, so the work is spread over the cluster and grows with the
number of participants, not with the driver.
"""

__all__ = ["settings", "schemas"]
