"""End-to-end announcement import.

Pasted announcements are read (blank ones rejected), extracted, linked to
the import that their reviewer saved and turned into drafts where the
reviewer's values win, then saved all-or-nothing per draft as boats,
boarding points and sailings.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tidebook.operators import announcements, imports
from tidebook.operators.changes import ChangeResult


def import_announcements(t, year: int = announcements.DEFAULT_YEAR) -> ChangeResult:
    """Returns the changed boats, boarding points and trips, and a report per
    announcement: doc_id, reason (``blank`` for rejected pastes), boat_id and
    the numbers of sailings and boarding points saved."""
    kept, blank = announcements.read_announcements(t.announcements)
    reviews = imports.drafts_from_posts(t.form_posts)
    extracted = announcements.extract_announcements(kept, year).join(
        imports.link_reviews(t.announcements, reviews, t.import_reviews), "doc_id", "left")
    drafts = imports.draft_imports(extracted, reviews)
    saved = imports.save_imports(drafts, t.users, t.boats, t.boarding_points, t.trips)
    report = saved.report.withColumnRenamed("seq", "doc_id").unionByName(
        blank.select("doc_id", "reason", F.lit(None).cast("long").alias("boat_id"),
                     F.lit(0).alias("trip_count"), F.lit(0).alias("boarding_count")))
    return ChangeResult(saved.tables, report)
