"""Job registry. Use ``from hearthbook import jobs``, then e.g. ``jobs.refresh_ledger(...)``."""

from hearthbook.plans.audit.changes import pending_settlement, txn_versions
from hearthbook.plans.audit.fetches import (
    archive_removed_txns,
    classify_feed_errors,
    fetch_completeness,
)
from hearthbook.plans.audit.files import drop_file_audit
from hearthbook.plans.audit.rejects import rejected_records
from hearthbook.plans.audit.stored import (
    approx_distinct_profile,
    hot_keys,
    late_arrivals,
    lookup_by_name,
    orphan_references,
    preview_txns,
    profile_tables,
)
from hearthbook.plans.balances.accounts import (
    balance_reconciliation,
    credit_utilisation,
    overdraft_spells,
    txn_balance_asof,
)
from hearthbook.plans.balances.anchors import anchor_gaps, daily_net, parent_balances
from hearthbook.plans.balances.carry import carry_balances
from hearthbook.plans.balances.filled import filled_balances
from hearthbook.plans.balances.history import (
    balance_history,
    balance_history_from_earliest,
    balance_history_merge,
    balance_history_two_sided,
)
from hearthbook.plans.balances.rollups import balance_report, owner_balance_summaries
from hearthbook.plans.categories.evaluate import (
    evaluate_predictions,
    suspect_labels,
    tune_neighbour_count,
)
from hearthbook.plans.categories.merchants import infer_merchants
from hearthbook.plans.categories.model import score_categories, train_category_model
from hearthbook.plans.categories.predict import (
    approx_nearest_labels,
    nearest_labels,
    predict_categories,
    predict_categories_by_owner,
    predict_categories_cutoff,
    suggest_statement_categories,
)
from hearthbook.plans.categories.training import (
    feed_category_crosswalk,
    import_label_history,
    relabel_training,
    training_label_conflicts,
    update_training,
)
from hearthbook.plans.cleanup.adopt import adopt_cleaned_tables, purge_and_clean
from hearthbook.plans.cleanup.groups import (
    description_clusters,
    relinked_account_groups,
)
from hearthbook.plans.cleanup.near_duplicates import (
    duplicate_clusters,
    near_duplicate_pairs,
)
from hearthbook.plans.cleanup.new_year import start_new_year
from hearthbook.plans.cleanup.rules import (
    clean_edit_duplicates,
    clean_ledger_duplicates,
    clean_raw_duplicates,
    duplicate_histogram,
    purge_accounts_like,
)
from hearthbook.plans.cycles.labelling import guesses_after_learning, ledger_corrections
from hearthbook.plans.cycles.ledger import (
    first_load,
    refresh_ledger,
    refresh_today,
    scheduled_refresh,
)
from hearthbook.plans.cycles.statements import refresh_statements, run_statement_cycle
from hearthbook.plans.cycles.upkeep import fold_changes
from hearthbook.plans.ingest.feed import (
    ingest_balances,
    ingest_feed_accounts,
    ingest_feed_txns,
    sync_sources,
)
from hearthbook.plans.ingest.inbox import land_inbox
from hearthbook.plans.ingest.manual import ingest_manual_accounts, ingest_manual_txns
from hearthbook.plans.ingest.named import load_files, load_named_files
from hearthbook.plans.ledger.build import build_ledger, unprocessed_txns
from hearthbook.plans.ledger.corrections import apply_edits
from hearthbook.plans.ledger.double_entry import export_journal
from hearthbook.plans.ledger.snapshots import ledger_snapshots, restore_ledger
from hearthbook.plans.reports.cash_flow import monthly_cash_flow, transfer_pairs
from hearthbook.plans.reports.categories import (
    approx_amount_quantiles,
    category_frequency,
    category_spend,
    spend_subtotals,
)
from hearthbook.plans.reports.merchants import (
    approx_frequent_descriptions,
    last_purchase,
    top_merchants,
)
from hearthbook.plans.reports.patterns import (
    recurring_charges,
    rolling_spend,
    unusual_amounts,
)
from hearthbook.plans.reports.payloads import payload_fields, payload_timestamps
from hearthbook.plans.review.audit import edit_history, review_grid_problems
from hearthbook.plans.review.export import (
    export_review,
    review_backlog,
    update_review_tabs,
)
from hearthbook.plans.review.pull import import_edits
from hearthbook.plans.statements.income import extract_income, income_ledger
from hearthbook.plans.statements.lines import import_statement_folder, import_statements
from hearthbook.plans.statements.reconcile import statement_reconciliation
from hearthbook.plans.statements.review import (
    export_owner_tabs,
    sync_statement_categories,
)
from hearthbook.streaming.backfill import backfill_feed
from hearthbook.streaming.chain import stream_across_cleanup, stream_feed_to_ledger
from hearthbook.streaming.feed import (
    stream_balance_snapshots,
    stream_ingest_txns,
    stream_source_health,
)
from hearthbook.streaming.files import stream_edits, stream_statement_files
from hearthbook.streaming.transactions import stream_categorise_txns, stream_daily_net

# These jobs require only a Spark session and a data directory.
JOBS_BY_CATEGORY = {
    "cycles": (
        refresh_ledger,
        first_load,
        scheduled_refresh,
        refresh_statements,
    ),
    "ingest": (
        sync_sources,
        ingest_feed_txns,
        ingest_feed_accounts,
        ingest_balances,
        ingest_manual_txns,
        ingest_manual_accounts,
        load_named_files,
    ),
    "ledger": (
        build_ledger,
        unprocessed_txns,
        apply_edits,
        ledger_snapshots,
        ledger_corrections,
    ),
    "review": (
        import_edits,
        export_review,
        update_review_tabs,
        export_journal,
        review_backlog,
        review_grid_problems,
        edit_history,
    ),
    "categories": (
        import_label_history,
        update_training,
        relabel_training,
        training_label_conflicts,
        feed_category_crosswalk,
        predict_categories,
        guesses_after_learning,
        nearest_labels,
        approx_nearest_labels,
        predict_categories_cutoff,
        predict_categories_by_owner,
        evaluate_predictions,
        tune_neighbour_count,
        suspect_labels,
        train_category_model,
        infer_merchants,
        suggest_statement_categories,
    ),
    "balances": (
        balance_history,
        carry_balances,
        balance_history_merge,
        balance_history_two_sided,
        owner_balance_summaries,
        filled_balances,
        balance_report,
        balance_reconciliation,
        txn_balance_asof,
        credit_utilisation,
        overdraft_spells,
        balance_history_from_earliest,
        parent_balances,
        daily_net,
        anchor_gaps,
    ),
    "statements": (
        import_statements,
        sync_statement_categories,
        export_owner_tabs,
        income_ledger,
        extract_income,
        statement_reconciliation,
    ),
    "cleanup": (
        clean_raw_duplicates,
        clean_ledger_duplicates,
        clean_edit_duplicates,
        adopt_cleaned_tables,
        purge_and_clean,
        start_new_year,
        duplicate_histogram,
        purge_accounts_like,
        near_duplicate_pairs,
        duplicate_clusters,
        description_clusters,
        relinked_account_groups,
    ),
    "audit": (
        classify_feed_errors,
        fetch_completeness,
        archive_removed_txns,
        txn_versions,
        pending_settlement,
        profile_tables,
        hot_keys,
        preview_txns,
        lookup_by_name,
        orphan_references,
        late_arrivals,
        approx_distinct_profile,
        drop_file_audit,
        rejected_records,
    ),
    "reports": (
        category_frequency,
        category_spend,
        spend_subtotals,
        approx_amount_quantiles,
        last_purchase,
        top_merchants,
        approx_frequent_descriptions,
        rolling_spend,
        recurring_charges,
        unusual_amounts,
        monthly_cash_flow,
        transfer_pairs,
        payload_fields,
        payload_timestamps,
    ),
    "streaming": (
        stream_ingest_txns,
        stream_balance_snapshots,
        stream_source_health,
        stream_edits,
        stream_statement_files,
        stream_categorise_txns,
        stream_daily_net,
        stream_feed_to_ledger,
        stream_across_cleanup,
        backfill_feed,
    ),
}

ALL_JOBS = tuple(
    job for category_jobs in JOBS_BY_CATEGORY.values() for job in category_jobs
)

# These require raw files, user input, or a working directory that persists across runs.
OPERATIONS = (
    land_inbox,
    import_statement_folder,
    load_files,
    run_statement_cycle,
    refresh_today,
    score_categories,
    restore_ledger,
    fold_changes,
)
