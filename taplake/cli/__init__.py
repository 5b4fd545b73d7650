"""CLI entry point: run ``taplake <job> ...``, or pass the same arguments to ``spark-submit taplake/__main__.py``.

Every job exits with 0 on success and 1 on failure, so a scheduler can chain, retry and alert.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from taplake.cli.arguments import build_parser
from taplake.errors import LakeError
from taplake.session import build_session
from taplake.sources.storage import scratch_scope

log = logging.getLogger("taplake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code. An already active SparkSession is reused and left running."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = existing_session or build_session(f"taplake-{options.job}")
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except LakeError as error:
        log.error("The %s job stopped: %s", options.job, error)
        return 1
    except Exception:
        log.exception("The %s job failed", options.job)
        return 1
    finally:
        if existing_session is None:
            spark.stop()
    return 0
