"""Jobs that write files or number rows must produce identical results when failed tasks are retried."""

import os

from pyspark import TaskContext

from docferry.llm import queries
from docferry.llm.arrays import map_batches
from docferry.llm.packing import tokenize_into_pieces, pack_pieces
from docferry.llm.token_files import read_token_files, write_token_files
from docferry.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import documents, make_random_text
from tests.support.tables import bag

ROWS = [(doc_id, make_random_text(doc_id, 10 + doc_id)) for doc_id in range(80)]


def fail_first_attempt(docs):
    """Return the rows unchanged, but crash each task's first attempt after it yields its batches."""

    def yield_then_crash(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    return map_batches(docs, yield_then_crash, docs.schema)


def test_token_files_have_no_missing_or_duplicate_rows_after_task_retry(
    spark, tmp_path
):
    def write_and_read(docs, name):
        write_token_files(
            docs,
            str(tmp_path / name),
            resolve_tokenizer_path(queries.FILE_TOKENIZER),
            0,
        )
        return bag(read_token_files(spark, str(tmp_path / name)))

    assert write_and_read(
        fail_first_attempt(documents(spark, ROWS)), "retried"
    ) == write_and_read(documents(spark, ROWS), "calm")


def test_packing_is_deterministic_after_task_retry(spark):
    def pack_documents(docs):
        return bag(
            pack_pieces(
                tokenize_into_pieces(
                    docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 0
                )
            )
        )

    assert pack_documents(fail_first_attempt(documents(spark, ROWS))) == pack_documents(
        documents(spark, ROWS)
    )
