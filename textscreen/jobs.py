"""Catalog of the named jobs and a command line to run one.

    python -m textscreen.jobs <job> <tables folder> [--show N] [--out PATH]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textscreen.plans import analytics, classifier, clusters, maintenance, reports, screening, streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # screening of incoming chat records
    "decode_messages": screening.decode,
    "quarantine_bad_records": screening.quarantine,
    "publish_messages": screening.publish_payloads,
    "message_tokens": screening.tokens,
    "term_frequency_vectors": screening.term_frequencies,
    "minhash_signatures": screening.signatures,
    "blocklist_keys": screening.blocklist_keys,
    "screen_exact": screening.exact,
    "screen_bloom": screening.bloom,
    "bloom_filter_build": screening.bloom_build,
    "bloom_false_positive_audit": screening.bloom_audit,
    "screen_similar": screening.similar,
    "best_similarity": screening.best_similarity,
    "screen_hybrid": screening.hybrid,
    "similar_pairs": screening.pairs,
    "minhash_candidate_pairs": screening.minhash_pairs,
    "screen_minhash": screening.minhash,
    "minhash_recall_audit": screening.minhash_recall,
    "entry_hit_counts": screening.entry_hits,
    "entry_similarity_hits": screening.entry_similarity,
    "admin_entry_effectiveness": screening.admin_effectiveness,
    "disguised_messages": screening.disguised_messages,
    "misspelled_messages": screening.misspelled_messages,
    "screen_phrases": screening.screen_phrases,
    "channel_block_rates": screening.channel_block_rates,
    # dashboard and feed
    "comment_view": reports.comment_view,
    "validate_log": reports.validate_log,
    "dashboard_summary": reports.dashboard_summary,
    "dashboard_report": reports.dashboard_report,
    "last_hour_comments": reports.last_hour,
    "latest_blocked": reports.latest_blocked,
    "admin_entries": reports.admin_entries,
    "attribute_blocked": reports.attribute_blocked,
    "comment_feed": reports.comment_feed,
    "newest_blocked": reports.newest_blocked,
    "search_comments": reports.search_comments,
    "comment_page": reports.comment_page,
    "page_count": reports.page_count,
    # trends and profiles
    "hourly_block_rate": analytics.hourly_block_rate,
    "daily_activity": analytics.daily_activity,
    "approx_hourly_users": analytics.approx_hourly_users,
    "top_blocked_users": analytics.top_blocked_users,
    "user_moderation_summary": analytics.user_moderation_summary,
    "moderator_activity": analytics.moderator_activity,
    "blocklist_growth": analytics.blocklist_growth,
    "repeated_messages": analytics.repeated_messages,
    "attribution_daily": analytics.attribution_daily,
    "moderation_latency": analytics.moderation_latency,
    "blocklist_as_of": analytics.blocklist_as_of,
    "author_repeat_offenders": analytics.author_repeat_offenders,
    "name_switching_authors": analytics.name_switching_authors,
    "author_sessions": analytics.author_sessions,
    "blocklist_entry_overlap": screening.entry_overlap,
    "stale_blocklist_entries": screening.stale_entries,
    # table maintenance and backfills
    "apply_moderator_actions": maintenance.apply_moderator_actions,
    "rejected_actions": maintenance.rejected_actions,
    "learn_blocklist": maintenance.learn_blocklist,
    "block_comments": maintenance.block_comments,
    "unblock_comments": maintenance.unblock_comments,
    "delete_comments": maintenance.delete_comments,
    "conform_blocklist": maintenance.conform_blocklist,
    "rejected_blocklist_entries": maintenance.rejected_blocklist_entries,
    "conform_accounts": maintenance.conform_accounts,
    "moderator_overrides": maintenance.moderator_overrides,
    "rescreen_log": maintenance.rescreen_log,
    "verdict_confusion": maintenance.verdict_confusion,
    "moderator_agreement": maintenance.moderator_agreement,
    "conform_log": maintenance.conform_log,
    "backfill_verdicts": maintenance.backfill_verdicts,
    "suggest_phrases": maintenance.suggest_phrases,
    "near_duplicate_clusters": clusters.near_duplicate_clusters,
    "spam_wave_timeline": clusters.spam_wave_timeline,
    "review_queue": clusters.review_queue,
    "toxicity_classifier": classifier.toxicity_classifier,
    # streaming jobs, run once over everything available
    "normalize_stream": streams.normalize_stream,
    "screen_exact_stream": streams.screen_exact_stream,
    "screen_similar_stream": streams.screen_similar_stream,
    "screen_as_of_arrival_stream": streams.screen_as_of_arrival_stream,
    "screen_hybrid_stream": streams.screen_hybrid_stream,
    "moderate_live_chat": streams.moderate_live_chat,
    "stream_minute_counts": streams.stream_minute_counts,
    "apply_actions_stream": streams.apply_actions_stream,
    "trailing_hour_stream": streams.trailing_hour_stream,
    "live_dashboard_stream": streams.live_dashboard_stream,
}


def main(argv: list[str] | None = None) -> None:
    from textscreen.session import build_session

    parser = argparse.ArgumentParser(description="Run one textscreen job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as parquet here instead of printing")
    args = parser.parse_args(argv)
    spark = build_session(f"textscreen-{args.job}")
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
