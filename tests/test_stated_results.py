"""Compare each job with its reference SQL on edge-case, sample and empty inputs, and on a stored corpus."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from litrank.cli import WRITER_MODULES, discover_jobs
from litrank.plain_sql import build_standalone_sql, stated_results
from litrank.sources.scratch import materialize
from tests.expected import assert_matches_sql, database, sort_rows, run_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if name in stated_results()}

CORPUS_READER_JOBS = [
    name
    for name, job in JOBS.items()
    if inspect.getmodule(job) not in WRITER_MODULES
    and "corpus_dir" in inspect.signature(job).parameters
]

CASES = [(inputs, name) for inputs in ("odd", "sample", "empty") for name in JOBS]
CASES += [("stored", name) for name in CORPUS_READER_JOBS]


@pytest.fixture(scope="module")
def arguments(odd_dir, sample_dir, empty_dir, odd_corpus):
    return {
        "odd": {"input_dir": odd_dir},
        "sample": {"input_dir": sample_dir},
        "empty": {"input_dir": empty_dir},
        "stored": {"input_dir": odd_dir, "corpus_dir": odd_corpus},
    }


@pytest.fixture(scope="module")
def running(spark, request, arguments):
    """Submit all selected cases to a thread pool, because a single small job leaves most cores idle."""

    def run_job(inputs, name):
        return materialize(JOBS[name](spark, **arguments[inputs]))

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [
        item.callspec.params for item in module_items if "running" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["inputs"], case["name"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs, name", CASES)
def test_job_matches_reference_sql(running, arguments, inputs, name):
    assert_matches_sql(
        running[inputs, name].result(), arguments[inputs]["input_dir"], name
    )


@pytest.mark.parametrize("name", JOBS)
def test_reference_sql_returns_rows_for_edge_case_inputs(odd_dir, name):
    assert run_reference_sql(odd_dir, name).fetchall()


def test_standalone_sql_matches_reference_sql(odd_dir):
    standalone_rows = (
        database(odd_dir).sql(build_standalone_sql("rank_genes")).fetchall()
    )
    assert sort_rows(standalone_rows) == sort_rows(
        run_reference_sql(odd_dir, "rank_genes").fetchall()
    )
