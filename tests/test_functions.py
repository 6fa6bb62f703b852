import bz2
import gzip
import io
import lzma
import tarfile
import uuid
import wave
import zipfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from docferry.functions import paths
from docferry.functions.content_types import (
    ALL_FORMATS,
    COMMON_FORMATS,
    UNKNOWN_TYPE,
    detect_type,
    make_type_detector,
)
from docferry.functions.times import EPOCH, elapsed_units, parse_timestamp, to_utc_date
from docferry.queries.copying import detect_further_formats
from docferry.schemas import SOURCE_BLOBS, Table
from tests.support.tables import create_dataframe, collect_as_dict, read_rows


def evaluate(spark, data_type, inputs, *expressions):
    """Load the inputs into column ``x`` and map each input to its expression results."""
    df = create_dataframe(
        spark, Table("inputs", {"x": data_type}), [(value,) for value in inputs]
    )
    result_columns = {
        f"result_{index}": expression for index, expression in enumerate(expressions)
    }
    return collect_as_dict(df.withColumns(result_columns), "x", *result_columns)


def test_path_functions(spark):
    expected = {
        "": (0, "", "", None, "/", ""),
        "Clients": (0, "Clients", "Clients", None, "Clients/", "Clients"),
        "Clients/Acme": (1, "", "Acme", "Clients", "Clients/Acme/", "Clients/Acme"),
        "Clients/商事/𝒜": (
            2,
            "𝒜",
            "𝒜",
            "Clients/商事",
            "Clients/商事/𝒜/",
            "Clients/商事",
        ),
        "C/Acme/Tax/24//": (
            5,
            "Tax/24",
            "",
            "C/Acme/Tax/24/",
            "C/Acme/Tax/24/",
            "C/Acme",
        ),
        "/C/Acme/Tax": (3, "C/Acme/Tax", "Tax", "/C/Acme", "/C/Acme/Tax/", "/C"),
        "C//Acme/Tax ": (3, "C//Acme/Tax ", "Tax ", "C//Acme", "C//Acme/Tax /", "C/"),
        "a/b/c\nd/e/f": (4, "c\nd/e/f", "f", "a/b/c\nd/e", "a/b/c\nd/e/f/", "a/b"),
    }
    function_names = [
        "slash_count",
        "relative_path",
        "leaf_name",
        "parent_path",
        "folder_key",
        "top_folder",
    ]
    assert (
        evaluate(
            spark,
            "string",
            expected,
            *(getattr(paths, name)("x") for name in function_names),
        )
        == expected
    )


def test_object_key_has_no_leading_slash_for_an_empty_path(spark):
    expected = {"": "a.pdf", "x": "x/a.pdf", "x/": "x//a.pdf"}
    assert (
        evaluate(spark, "string", expected, paths.object_key("x", lit("a.pdf")))
        == expected
    )


def test_extension_lowercases_only_ascii(spark):
    expected = {"a.tar.GZ": "gz", "README": "", "a.": "", ".Env": "env", "a.ÉX": "Éx"}
    assert evaluate(spark, "string", expected, paths.extension("x")) == expected


def test_parse_timestamp_matches_standard_library(spark):
    times = ["T00:00", " 23:59", "T10:15:07", "T10:15:07.5", "T10:15:07.123456789"]
    offsets = ["", "Z", "+00:00", "-00:30", "+05:45", "-23:59"]
    suffixes = ["", *(time + offset for time in times for offset in offsets)]
    inputs = [
        day + suffix for day in ("2024-02-29", "1500-01-01") for suffix in suffixes
    ]
    parsed = {text: datetime.fromisoformat(text) for text in inputs}
    expected = {
        text: value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        for text, value in parsed.items()
    }
    assert evaluate(spark, "string", inputs, parse_timestamp("x")) == expected


def test_parse_timestamp_returns_null_for_malformed_input(spark):
    inputs = [
        None,
        "",
        "junk",
        "2024",
        "2024-3-1",
        "10:00:00",
        "2023-02-29",
        "0000-01-01",
        "２０２４-03-01",
        " 2024-03-01",
    ]
    inputs += [
        "2024-03-01" + suffix
        for suffix in (
            "\n",
            "Z",
            "T10",
            "T24:00",
            "T10:00:60",
            "T10:00.5",
            "T10:00+0100",
        )
    ]
    assert set(evaluate(spark, "string", inputs, parse_timestamp("x")).values()) == {
        None
    }


def test_utc_date_and_elapsed_units_round_toward_negative_infinity(spark):
    expected = {
        EPOCH - timedelta(microseconds=1): (date(1969, 12, 31), -1),
        EPOCH: (date(1970, 1, 1), 0),
        EPOCH + timedelta(hours=23, minutes=59): (date(1970, 1, 1), 23),
    }
    hours = elapsed_units(lit(EPOCH), "x", timedelta(hours=1))
    assert evaluate(spark, "timestamp", expected, to_utc_date("x"), hours) == expected


def make_zip_archive(**entries):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in entries.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def silence():
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as wav_file:
        wav_file.setparams((1, 1, 8000, 0, "NONE", ""))
    return buffer.getvalue()


OFFICE_MIME_PREFIX = "application/vnd.openxmlformats-officedocument"

# Synthetic file contents mapped to their expected MIME types under (COMMON_FORMATS, ALL_FORMATS).
CONTENTS = {
    b"": (UNKNOWN_TYPE, UNKNOWN_TYPE),
    b"%PD": (UNKNOWN_TYPE, UNKNOWN_TYPE),
    b"\n%PDF-1.4": (UNKNOWN_TYPE, UNKNOWN_TYPE),
    b"%PDF": ("application/pdf", "application/pdf"),
    b"\xff\xd8\xff": ("image/jpeg", "image/jpeg"),
    b"GIF89a": ("image/gif", "image/gif"),
    b"BMK ledger": ("image/bmp", "image/bmp"),
    b"MM\0*": ("image/tiff", "image/tiff"),
    b"xMM\0*": (UNKNOWN_TYPE, UNKNOWN_TYPE),
    b"II*\0\x10\0\0\0CR\x02": ("image/tiff", "image/x-canon-cr2"),
    b"RIFF\n\r\x85\xffWEBP": ("image/webp", "image/webp"),
    b"RIFF1234DATAWEBP": (UNKNOWN_TYPE, UNKNOWN_TYPE),
    b"\x89PNG\r\n\x1a\n\0\0\0\x08acTL": ("image/png", "image/apng"),
    b"\x89PNG\r\n\x1a\nIDAT\0\0\0\x08acTL": ("image/png", "image/png"),
    b"\0\0\0\x18ftypheic": (UNKNOWN_TYPE, "image/heic"),
    b"\0\0\0\x18ftypmif1\0\0\0\0mif1avif": (UNKNOWN_TYPE, "image/avif"),
    b"\0\0\0\x18ftypisom": (UNKNOWN_TYPE, "video/mp4"),
    b"\x1a\x45\xdf\xa3\x9f\x42\x82\x84webm": (UNKNOWN_TYPE, "video/webm"),
    b"ID3\x04\0": (UNKNOWN_TYPE, "audio/mpeg"),
    b"{\\rtf1": (UNKNOWN_TYPE, "application/rtf"),
    silence(): (UNKNOWN_TYPE, "audio/x-wav"),
    gzip.compress(b"x"): ("application/gzip", "application/gzip"),
    bz2.compress(b"x"): (UNKNOWN_TYPE, "application/x-bzip2"),
    lzma.compress(b"x"): (UNKNOWN_TYPE, "application/x-xz"),
    tarfile.TarInfo("x").tobuf(): (UNKNOWN_TYPE, "application/x-tar"),
    make_zip_archive(notes="see word/ and xl/"): ("application/zip", "application/zip"),
    make_zip_archive(mimetype="application/epub+zip"): (
        "application/zip",
        "application/epub+zip",
    ),
    make_zip_archive(types="", **{"word/document.xml": ""}): (
        "application/zip",
        f"{OFFICE_MIME_PREFIX}.wordprocessingml.document",
    ),
    make_zip_archive(**{"xl/workbook.xml": ""}): (
        "application/zip",
        f"{OFFICE_MIME_PREFIX}.spreadsheetml.sheet",
    ),
    make_zip_archive(padding="x" * 512, **{"ppt/slides": ""}): (
        "application/zip",
        "application/zip",
    ),
}


@pytest.mark.parametrize(
    ("formats", "place"), [(COMMON_FORMATS, 0), (ALL_FORMATS, 1)], ids=["common", "all"]
)
def test_column_expression_and_python_detector_return_same_types(spark, formats, place):
    expected = {content: mime_types[place] for content, mime_types in CONTENTS.items()}
    assert evaluate(spark, "binary", [None, *CONTENTS], detect_type("x", formats)) == {
        None: UNKNOWN_TYPE,
        **expected,
    }
    assert {
        content: make_type_detector(formats)(content) for content in CONTENTS
    } == expected


def test_detect_further_formats_covers_every_readable_file(spark, data_dir):
    detectors = make_type_detector(ALL_FORMATS), make_type_detector(COMMON_FORMATS)
    readable_blobs = (
        blob for blob in read_rows(data_dir, SOURCE_BLOBS) if blob["status"] == 200
    )
    expected = {
        blob["document_id"]: tuple(
            detect(blob["content"] or b"") for detect in detectors
        )
        for blob in readable_blobs
    }
    assert (
        collect_as_dict(
            detect_further_formats(spark, data_dir),
            "document_id",
            "content_type",
            "common_type",
        )
        == expected
    )
