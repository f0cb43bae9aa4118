"""Every job with a DuckDB statement of its result, compared row for row."""

import pytest

from moodlens.plans import (archive, cells, collect, corpus, drivers, feed_jobs, labelling, records, steps, tokens, trends,
                            vector_jobs, windows)
from moodlens.streaming import collect as stream_collect
from moodlens.streaming import accounts, alerts, archive_feed, deletions, live, raw_text

from tests.oracle import assert_same

CASES = [
    (archive.select_posts, archive.SELECT_POSTS_SQL),
    (archive.full_text_history, archive.FULL_TEXT_HISTORY_SQL),
    (archive.full_text_stream, archive.FULL_TEXT_STREAM_SQL),
    (archive.filter_resume, archive.FILTER_RESUME_SQL),
    (archive.limit_recent, archive.LIMIT_RECENT_SQL),
    (archive.cleanse_posts, archive.CLEANSE_POSTS_SQL),
    (archive.letters_only_job, archive.LETTERS_ONLY_SQL),
    (archive.tokenize_job, archive.TOKENIZE_SQL),
    (archive.explode_lines, archive.EXPLODE_LINES_SQL),
    (archive.dedupe_statuses, archive.DEDUPE_STATUSES_SQL),
    (archive.late_arrival_report, archive.LATE_ARRIVAL_REPORT_SQL),
    (archive.format_epoch, archive.FORMAT_EPOCH_SQL),
    (archive.collection_cutoffs, archive.COLLECTION_CUTOFFS_SQL),
    (archive.duplicate_text_report, archive.DUPLICATE_TEXT_REPORT_SQL),
    (archive.lexicon_polarity, archive.LEXICON_POLARITY_SQL),
    (archive.class_tally, archive.CLASS_TALLY_SQL),
    (archive.daily_topic_sentiment, archive.DAILY_TOPIC_SENTIMENT_SQL),
    (archive.user_sentiment_profile, archive.USER_SENTIMENT_PROFILE_SQL),
    (tokens.top_tokens_by_class, tokens.TOP_TOKENS_BY_CLASS_SQL),
    (corpus.split_corpus, corpus.SPLIT_CORPUS_SQL),
    (corpus.index_corpus_tsv, corpus.INDEX_CORPUS_TSV_SQL),
    (corpus.load_raw_table, corpus.LOAD_RAW_TABLE_SQL),
    (corpus.corpus_file_stats, corpus.CORPUS_FILE_STATS_SQL),
    (corpus.ingest_progress, corpus.INGEST_PROGRESS_SQL),
    (corpus.scan_keyed_tsv, corpus.SCAN_KEYED_TSV_SQL),
    (corpus.load_keyed_tsv, corpus.LOAD_KEYED_TSV_SQL),
    (cells.cells_latest, cells.CELLS_LATEST_SQL),
    (cells.cells_range_scan, cells.CELLS_RANGE_SCAN_SQL),
    (cells.key_ranges, cells.KEY_RANGES_SQL),
    (cells.range_counts, cells.RANGE_COUNTS_SQL),
    (cells.build_training_set, cells.BUILD_TRAINING_SET_SQL),
    (records.decode_training_cells, records.DECODE_TRAINING_CELLS_SQL),
    (records.training_class_balance, records.TRAINING_CLASS_BALANCE_SQL),
    (records.scan_eval_json, records.SCAN_EVAL_JSON_SQL),
    (records.lexicon_agreement, records.LEXICON_AGREEMENT_SQL),
    (records.labelled_features, records.LABELLED_FEATURES_SQL),
    (vector_jobs.load_word_vectors, vector_jobs.LOAD_WORD_VECTORS_SQL),
    (vector_jobs.join_token_vectors, vector_jobs.JOIN_TOKEN_VECTORS_SQL),
    (vector_jobs.document_vectors, vector_jobs.DOCUMENT_VECTORS_SQL),
    (vector_jobs.vocabulary_coverage, vector_jobs.VOCABULARY_COVERAGE_SQL),
    (vector_jobs.similar_words, vector_jobs.SIMILAR_WORDS_SQL),
    (feed_jobs.scan_status_json, feed_jobs.SCAN_STATUS_JSON_SQL),
    (windows.sentiment_by_window, windows.SENTIMENT_BY_WINDOW_SQL),
    (windows.capped_window_sentiment, windows.CAPPED_WINDOW_SENTIMENT_SQL),
    (collect.collect_history, collect.COLLECT_HISTORY_SQL),
    (collect.collect_history_resume, collect.COLLECT_HISTORY_SQL),
    (stream_collect.collect_stream, stream_collect.COLLECT_STREAM_SQL),
    (live.live_window_sentiment, windows.SENTIMENT_BY_WINDOW_SQL),
    (live.live_scored_snapshot, live.LIVE_SCORED_SNAPSHOT_SQL),
    (live.live_tally_snapshot, windows.LIVE_TALLY_SNAPSHOT_SQL),
    (live.stream_lexicon_labels, live.STREAM_LEXICON_LABELS_SQL),
    (live.stream_status_text, live.STREAM_STATUS_TEXT_SQL),
    (live.stream_tumbling_window, live.STREAM_TUMBLING_WINDOW_SQL),
    (live.stream_dedupe_feed, live.STREAM_DEDUPE_FEED_SQL),
    (corpus.merge_keyed_posts, corpus.MERGE_KEYED_POSTS_SQL),
    (drivers.sentiment_drivers, drivers.SENTIMENT_DRIVERS_SQL),
    (accounts.sentiment_by_user_window, accounts.SENTIMENT_BY_USER_WINDOW_SQL),
    (archive_feed.archive_live_feed, archive_feed.ARCHIVE_LIVE_FEED_SQL),
    (trends.trending_terms, trends.TRENDING_TERMS_SQL),
    (labelling.draw_labelling_sample, labelling.DRAW_LABELLING_SAMPLE_SQL),
    (labelling.expand_lexicon, labelling.EXPAND_LEXICON_SQL),
    (deletions.purge_deleted_posts, deletions.PURGE_DELETED_POSTS_SQL),
    (alerts.sentiment_alerts, alerts.SENTIMENT_ALERTS_SQL),
    (raw_text.live_raw_text_sentiment, raw_text.LIVE_RAW_TEXT_SENTIMENT_SQL),
] + [(getattr(steps, n[:-4].lower()), getattr(steps, n)) for n in sorted(dir(steps))
     if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), data_dir, sql)
