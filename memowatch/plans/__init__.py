"""The jobs. Each takes a session and a folder of input tables, and returns a DataFrame.

A :class:`memowatch.Tables` can stand in for the folder, to choose neural text models or stored features.
A ``classifier`` is a name in ``model_weights``, the path of a saved or imported one, or the object itself.
A job that stores its result takes ``output``; without it, a new place in the shared folder is used.

The descriptions of the jobs use these words:

payment
    A ``txn_id``. Rows that repeat one are redeliveries and count once.
usable payment
    One that has a sender, a receiver and a date. Jobs about accounts or months read only these.
pair, pair-month
    A sender and a receiver, in that direction; and their payments in one calendar month,
    which ``year_month`` gives as in 202402.
hostile
    A payment whose cleaned description has a ``toxicity`` of 0.5 or more.
flagged
    A pair whose ``probability_abuse`` is 0.5 or more.
verdict
    A person's latest decision on a pair-month: 1 confirms abuse and 0 clears it.
"""
