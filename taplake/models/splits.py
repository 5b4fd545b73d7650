"""Train/test split for measuring model accuracy on held-out records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"


def data_split(is_labeled: Column, test_every: int = 5) -> Column:
    """Assign each record deterministically to 'train', 'test' or 'unlabeled'.

    Labeled records go to 'test' when ``record_id`` is divisible by ``test_every``.
    """
    return (
        when(~is_labeled, UNLABELED)
        .when(col("record_id") % test_every == 0, TEST)
        .otherwise(TRAIN)
    )
