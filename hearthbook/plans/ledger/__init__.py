"""Jobs for the ledger, which holds every transaction with its account names and category label.

``(txn_cat, txn_cat_flag)`` has three states: ``('', false)`` is unlabelled, ``(label, false)`` is
an unconfirmed prediction, and a true flag means the row was manually confirmed.
"""

UNLABELLED = "txn_cat = '' AND NOT txn_cat_flag"
