"""Map each job with an exact result to the reference SQL for its expected output."""

from hearthbook import jobs
from hearthbook.plans.audit import sql as audit_sql
from hearthbook.plans.balances import sql as balances_sql
from hearthbook.plans.categories import sql as categories_sql
from hearthbook.plans.cleanup import sql as cleanup_sql
from hearthbook.plans.cycles import sql as cycles_sql
from hearthbook.plans.ingest import sql as ingest_sql
from hearthbook.plans.ledger import sql as ledger_sql
from hearthbook.plans.reports import sql as reports_sql
from hearthbook.plans.review import sql as review_sql
from hearthbook.plans.statements import sql as statements_sql
from hearthbook.streaming import sql as streaming_sql

EXPECTED_SQL_BY_JOB = {
    jobs.refresh_ledger: cycles_sql.REFRESHED_LEDGER,
    jobs.first_load: cycles_sql.INITIAL_LEDGER,
    jobs.scheduled_refresh: cycles_sql.WEEKLY_LEDGER,
    jobs.refresh_statements: cycles_sql.REFRESHED_STATEMENTS,
    jobs.sync_sources: ingest_sql.SYNC_REPORT,
    jobs.ingest_feed_txns: ingest_sql.NEW_FEED_TXNS,
    jobs.ingest_feed_accounts: ingest_sql.NEW_FEED_ACCOUNTS,
    jobs.ingest_balances: ingest_sql.NEW_BALANCES,
    jobs.ingest_manual_txns: ingest_sql.NEW_MANUAL_TXNS,
    jobs.ingest_manual_accounts: ingest_sql.NEW_MANUAL_ACCOUNTS,
    jobs.load_named_files: ingest_sql.IMPORTED_FROM_NAMED_FILES,
    jobs.build_ledger: ledger_sql.NEW_LEDGER_ROWS,
    jobs.unprocessed_txns: ledger_sql.UNPOSTED_TXNS,
    jobs.apply_edits: ledger_sql.CORRECTED_LEDGER,
    jobs.ledger_snapshots: ledger_sql.SNAPSHOT_SUMMARIES,
    jobs.ledger_corrections: categories_sql.EDITS_AND_PREDICTIONS,
    jobs.import_edits: review_sql.MERGED_EDITS,
    jobs.export_review: review_sql.REVIEW_TABS,
    jobs.update_review_tabs: review_sql.CHANGED_TABS,
    jobs.export_journal: ledger_sql.JOURNAL_POSTINGS,
    jobs.review_backlog: review_sql.REVIEW_BACKLOG,
    jobs.review_grid_problems: review_sql.GRID_PROBLEMS,
    jobs.edit_history: review_sql.CELL_CHANGES,
    jobs.import_label_history: categories_sql.LABEL_HISTORY,
    jobs.update_training: categories_sql.NEW_TRAINING_ROWS,
    jobs.relabel_training: categories_sql.RELABELLED_TRAINING,
    jobs.training_label_conflicts: categories_sql.LABEL_CONFLICTS,
    jobs.feed_category_crosswalk: categories_sql.CATEGORY_CROSSWALK,
    jobs.predict_categories: categories_sql.PREDICTIONS,
    jobs.guesses_after_learning: categories_sql.PREDICTIONS_BEFORE_AND_AFTER,
    jobs.nearest_labels: categories_sql.NEAREST_LABELS,
    jobs.predict_categories_cutoff: categories_sql.PREDICTIONS_WITHIN_CUTOFF,
    jobs.predict_categories_by_owner: categories_sql.PREDICTIONS_BY_OWNER,
    jobs.evaluate_predictions: categories_sql.CONFUSION_TABLE,
    jobs.tune_neighbour_count: categories_sql.ACCURACY_BY_K,
    jobs.suspect_labels: categories_sql.SUSPECT_LABELS,
    jobs.suggest_statement_categories: categories_sql.STATEMENT_SUGGESTIONS,
    jobs.balance_history: balances_sql.BALANCE_HISTORY,
    jobs.carry_balances: balances_sql.INCREMENTAL_HISTORY,
    jobs.balance_history_merge: balances_sql.FROZEN_AND_RESTATED,
    jobs.balance_history_two_sided: balances_sql.OPENING_BALANCES,
    jobs.owner_balance_summaries: balances_sql.OWNER_BALANCES,
    jobs.filled_balances: balances_sql.FILLED_BALANCES,
    jobs.balance_report: balances_sql.ROLLUP_TOTALS,
    jobs.balance_reconciliation: balances_sql.UNEXPLAINED_CHANGES,
    jobs.txn_balance_asof: balances_sql.REGISTER,
    jobs.credit_utilisation: balances_sql.CREDIT_UTILISATION,
    jobs.overdraft_spells: balances_sql.OVERDRAFT_SPELLS,
    jobs.balance_history_from_earliest: balances_sql.HISTORY_FROM_EARLIEST,
    jobs.parent_balances: balances_sql.PARENT_BALANCES,
    jobs.daily_net: balances_sql.LEDGER_DAILY_NET,
    jobs.anchor_gaps: balances_sql.ANCHOR_GAPS,
    jobs.import_statements: statements_sql.STATEMENT_LINES,
    jobs.sync_statement_categories: statements_sql.CATEGORISED_LINES,
    jobs.export_owner_tabs: statements_sql.OWNER_TABS,
    jobs.income_ledger: statements_sql.INCOME_REPORT,
    jobs.extract_income: statements_sql.MERGED_INCOME,
    jobs.statement_reconciliation: statements_sql.MATCHED_LINES,
    jobs.clean_raw_duplicates: cleanup_sql.CLEANED_RAW,
    jobs.clean_ledger_duplicates: cleanup_sql.CLEANED_LEDGER,
    jobs.clean_edit_duplicates: cleanup_sql.CLEANED_EDITS,
    jobs.adopt_cleaned_tables: cleanup_sql.CLEANUP_OUTCOMES,
    jobs.purge_and_clean: cleanup_sql.REMOVED_ROWS,
    jobs.start_new_year: cleanup_sql.ARCHIVED_AND_RETAINED,
    jobs.duplicate_histogram: cleanup_sql.DUPLICATE_HISTOGRAM,
    jobs.purge_accounts_like: cleanup_sql.WITHOUT_MANUAL_ACCOUNTS,
    jobs.near_duplicate_pairs: cleanup_sql.NEAR_DUPLICATE_PAIRS,
    jobs.duplicate_clusters: cleanup_sql.NEAR_DUPLICATE_CLUSTERS,
    jobs.description_clusters: cleanup_sql.SPELLING_CLUSTERS,
    jobs.relinked_account_groups: cleanup_sql.ACCOUNT_GROUPS,
    jobs.classify_feed_errors: audit_sql.FEED_ERRORS,
    jobs.fetch_completeness: audit_sql.FETCH_COMPLETENESS,
    jobs.archive_removed_txns: audit_sql.WITHDRAWN_TXNS,
    jobs.txn_versions: audit_sql.TXN_VERSIONS,
    jobs.pending_settlement: audit_sql.SETTLEMENTS,
    jobs.profile_tables: audit_sql.TABLE_PROFILES,
    jobs.hot_keys: audit_sql.HOT_KEYS,
    jobs.preview_txns: audit_sql.FIRST_TXNS,
    jobs.lookup_by_name: audit_sql.SERVICE_CHARGE_EDITS,
    jobs.orphan_references: audit_sql.ORPHANED_KEYS,
    jobs.late_arrivals: audit_sql.LOAD_DELAYS,
    jobs.drop_file_audit: audit_sql.FILE_AUDIT,
    jobs.rejected_records: audit_sql.REJECTED_RECORDS,
    jobs.category_frequency: reports_sql.CATEGORY_FREQUENCY,
    jobs.category_spend: reports_sql.CATEGORY_SPEND,
    jobs.spend_subtotals: reports_sql.SPEND_SUBTOTALS,
    jobs.last_purchase: reports_sql.LAST_PURCHASES,
    jobs.top_merchants: reports_sql.TOP_MERCHANTS,
    jobs.rolling_spend: reports_sql.ROLLING_SPEND,
    jobs.recurring_charges: reports_sql.RECURRING_CHARGES,
    jobs.unusual_amounts: reports_sql.UNUSUAL_AMOUNTS,
    jobs.monthly_cash_flow: reports_sql.MONTHLY_CASH_FLOW,
    jobs.transfer_pairs: reports_sql.TRANSFER_PAIRS,
    jobs.payload_fields: reports_sql.PAYLOAD_FIELDS,
    jobs.payload_timestamps: reports_sql.AUTHORISATION_TIMES,
    jobs.stream_ingest_txns: streaming_sql.STREAMED_TXNS_SQL,
    jobs.stream_balance_snapshots: streaming_sql.BALANCE_SNAPSHOTS_SQL,
    jobs.stream_source_health: streaming_sql.SOURCE_HEALTH_SQL,
    jobs.stream_edits: review_sql.EDITS_WITH_PULL,
    jobs.stream_statement_files: streaming_sql.STREAMED_STATEMENT_LINES_SQL,
    jobs.stream_categorise_txns: streaming_sql.CATEGORISED_NEW_TXNS_SQL,
    jobs.stream_daily_net: streaming_sql.DAILY_NET_SQL,
    jobs.stream_feed_to_ledger: streaming_sql.INGESTED_AND_CATEGORISED_TXNS_SQL,
    jobs.stream_across_cleanup: streaming_sql.LEDGER_ACROSS_CLEANUP_SQL,
    jobs.backfill_feed: streaming_sql.WEEKLY_INTAKE_SQL,
}
