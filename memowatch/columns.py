"""Column names shared by all jobs. Models select their input features by these names."""

from collections.abc import Sequence

PAIR_KEYS = ["sender_id", "receiver_id"]
PAIR_MONTH_KEYS = [*PAIR_KEYS, "year_month"]
# Undirected pair key: the same two accounts regardless of payment direction.
ACCOUNT_PAIR_KEYS = ["account_low", "account_high"]
TIME_ORDER_COLUMNS = ["tx_date", "txn_id"]

REQUIRED_COLUMNS = ["tx_description", "sender_id", "receiver_id", "tx_date", "amount"]
PROBABILITY_COLUMNS = ["probability_non_abuse", "probability_abuse"]

# The token or feature name under which a model stores its intercept.
BIAS_TERM = "<bias>"

TOXICITY_CLASSES = [
    "toxicity",
    "severe_toxicity",
    "obscene",
    "identity_attack",
    "insult",
    "threat",
    "sexual_explicit",
]
EMOTIONS = ["anger", "fear", "joy", "love", "neutral", "sadness", "surprise"]
TEXT_STATISTICS = [
    "length_transaction",
    "mixedcase",
    "lowercase",
    "upper_case",
    "number_words",
    "punctuation_found",
    "all_punctuation_or_number",
    "number_contains",
    "longest_word",
    "words_prop_length",
]

# Aggregations applied to each payment-level signal per pair-month. Features are named <signal>_<statistic>.
MONTHLY_STATISTICS = {
    **{name: ["percentile"] for name in TOXICITY_CLASSES},
    **{name: ["sum"] for name in EMOTIONS if name != "joy"},
    "joy": ["max"],
    "neg": ["max"],
    "length_transaction": ["min", "max", "median"],
    "longest_word": ["min", "max", "median"],
    "number_words": ["min", "max", "median"],
    "words_prop_length": ["min", "max", "median"],
    "amount": ["mean"],
    "mixedcase": ["mean"],
    "lowercase": ["mean"],
    "upper_case": ["mean"],
    "punctuation_found": ["mean"],
    "all_punctuation_or_number": ["mean"],
    "number_contains": ["mean"],
    "compound": ["mean"],
    "num_trans": ["sum"],
}
# Number of active days, maximum payments per day, and days between the first and last active day.
DAY_FEATURES = ["date", "max_trans_in_day", "day_between_max_min"]
MONTHLY_FEATURES = [
    *(
        f"{signal}_{stat}"
        for signal, stats in MONTHLY_STATISTICS.items()
        for stat in stats
    ),
    *DAY_FEATURES,
]
EMOTION_FEATURES = [f"{name}_{MONTHLY_STATISTICS[name][0]}" for name in EMOTIONS]

# Features that are also included for the reverse pair and for each lag month.
LAGGED_FEATURES = [
    *(f"{name}_percentile" for name in TOXICITY_CLASSES),
    *EMOTION_FEATURES,
    "length_transaction_median",
    "longest_word_median",
    "amount_mean",
    "num_trans_sum",
    "date",
    "day_between_max_min",
]
RECIPROCAL_PREFIX = "recip_"


def lag_prefix(months_back: int) -> str:
    return f"month_min{months_back}_"


def feature_names(lag: int, carried: Sequence[str] = LAGGED_FEATURES) -> list[str]:
    """Return the feature column names of a feature table with ``lag`` lag months."""
    prefixes = [
        RECIPROCAL_PREFIX,
        *(lag_prefix(months_back) for months_back in range(1, lag + 1)),
    ]
    return [
        *MONTHLY_FEATURES,
        *(prefix + name for prefix in prefixes for name in carried),
    ]
