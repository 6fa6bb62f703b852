"""MIME type detection from a file's magic bytes. The filename and source-reported type are ignored.

A format is a MIME type and a pattern that must match at the start of the header; the first match
wins. The same patterns run as a column expression and, on files in transit, inside copy tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, decode, lit, substring, when

Formats = tuple[tuple[str, str], ...]

HEADER_BYTES = 512
UNKNOWN_TYPE = "application/octet-stream"

# Published signatures of the formats that determine whether a document is queued, and of plain archives.
COMMON_FORMATS: Formats = (
    ("application/pdf", r"%PDF"),
    ("image/png", r"\x89PNG"),
    ("image/jpeg", r"\xff\xd8\xff"),
    ("image/gif", r"GIF"),
    ("image/tiff", r"II\*\x00|MM\x00\*"),
    ("image/bmp", r"BM"),
    ("image/webp", r"RIFF.{4}WEBP"),
    ("application/zip", r"PK\x03\x04"),
    ("application/gzip", r"\x1f\x8b\x08"),
)

# A zip entry's name follows its 30-byte local header.
_ZIP_FIRST_ENTRY = r"PK\x03\x04.{26}"
_ZIP_ANY_ENTRY = rf"(?=PK\x03\x04).*?{_ZIP_FIRST_ENTRY}"
_OFFICE_XML = "application/vnd.openxmlformats-officedocument"

# Zip containers that declare their MIME type in a first entry named "mimetype".
_MIMETYPE_ENTRY_CONTAINERS = (
    "application/epub+zip",
    "application/vnd.oasis.opendocument.text",
    "application/vnd.oasis.opendocument.spreadsheet",
    "application/vnd.oasis.opendocument.presentation",
)

# Published signatures that share a prefix with a common format, and so must be checked before it.
_SUBTYPE_FORMATS: Formats = (
    *(
        (mime_type, f"{_ZIP_FIRST_ENTRY}mimetype{re.escape(mime_type)}")
        for mime_type in _MIMETYPE_ENTRY_CONTAINERS
    ),
    (f"{_OFFICE_XML}.wordprocessingml.document", f"{_ZIP_ANY_ENTRY}word/"),
    (f"{_OFFICE_XML}.spreadsheetml.sheet", f"{_ZIP_ANY_ENTRY}xl/"),
    (f"{_OFFICE_XML}.presentationml.presentation", f"{_ZIP_ANY_ENTRY}ppt/"),
    ("image/apng", r"\x89PNG(?:(?!IDAT).)*?\x00\x00\x00\x08acTL"),
    ("image/x-canon-cr2", r"(?:II\*\x00|MM\x00\*).{4}CR"),
)

# Published signatures of other document, image, audio, video, archive, font and executable formats.
_ADDITIONAL_FORMATS: Formats = (
    ("application/rtf", r"\{\\rtf"),
    ("application/postscript", r"%!PS"),
    ("application/x-ole-storage", r"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"),
    ("application/x-sqlite3", r"SQLite format 3\x00"),
    ("application/dicom", r".{128}DICM"),
    ("image/avif", r".{4}ftyp(?:avi[fs]|m[is]f1(?:.{4}){1,4}avif)"),
    ("image/heic", r".{4}ftyp(?:hei[cx]|m[is]f1(?:.{4}){1,4}heic)"),
    ("image/x-canon-cr3", r".{4}ftypcrx\x20"),
    ("image/x-fuji-raf", r"FUJIFILMCCD-RAW"),
    ("image/x-olympus-orf", r"IIR[OS]"),
    ("image/jp2", r"\x00\x00\x00\x0cjP\x20\x20\r\n\x87\n"),
    ("image/jxl", r"\xff\x0a|\x00\x00\x00\x0cJXL\x20\r\n\x87\n"),
    ("image/vnd.ms-photo", r"II\xbc"),
    ("image/vnd.adobe.photoshop", r"8BPS"),
    ("image/vnd.dwg", r"AC10\d\d"),
    ("image/x-xcf", r"gimp xcf"),
    ("image/qoi", r"qoif"),
    ("audio/mp4", r".{4}ftypM4[AB]\x20"),
    ("audio/mpeg", r"ID3[\x02-\x04]|\xff[\xf2\xf3\xfa\xfb]"),
    ("audio/aac", r"\xff[\xf1\xf9]"),
    ("audio/ogg", r"OggS"),
    ("audio/x-flac", r"fLaC"),
    ("audio/x-wav", r"RIFF.{4}WAVE"),
    ("audio/x-aiff", r"FORM.{4}AIF[FC]"),
    ("audio/amr", r"#!AMR"),
    ("audio/midi", r"MThd"),
    ("video/quicktime", r".{4}ftypqt\x20\x20"),
    ("video/x-m4v", r".{4}ftypM4V"),
    ("video/3gpp", r".{4}ftyp3gp"),
    ("video/mp4", r".{4}ftyp(?:iso[m2-6]|mp4[12]|avc1|dash)"),
    ("video/webm", r"\x1a\x45\xdf\xa3.*?\x42\x82.webm"),
    ("video/x-matroska", r"\x1a\x45\xdf\xa3.*?\x42\x82.matroska"),
    ("video/x-msvideo", r"RIFF.{4}AVI\x20"),
    ("video/x-ms-wmv", r"\x30\x26\xb2\x75\x8e\x66\xcf\x11"),
    ("video/x-flv", r"FLV\x01"),
    ("video/mpeg", r"\x00\x00\x01[\xb3\xba]"),
    ("application/x-7z-compressed", r"7z\xbc\xaf\x27\x1c"),
    ("application/x-rar-compressed", r"Rar!\x1a\x07[\x00\x01]"),
    ("application/x-bzip2", r"BZh[1-9]"),
    ("application/x-xz", r"\xfd7zXZ\x00"),
    ("application/zstd", r"\x28\xb5\x2f\xfd"),
    ("application/x-lz4", r"\x04\x22\x4d\x18"),
    ("application/x-lzip", r"LZIP"),
    ("application/x-compress", r"\x1f[\x9d\xa0]"),
    ("application/x-tar", r".{257}ustar"),
    ("application/vnd.ms-cab-compressed", r"MSCF"),
    ("application/x-rpm", r"\xed\xab\xee\xdb"),
    ("application/x-deb", r"!<arch>\ndebian-binary"),
    ("application/x-unix-archive", r"!<arch>\n"),
    ("font/woff", r"wOFF"),
    ("font/woff2", r"wOF2"),
    ("font/otf", r"OTTO\x00"),
    ("font/ttf", r"\x00\x01\x00\x00\x00"),
    ("application/wasm", r"\x00asm"),
    ("application/x-executable", r"\x7fELF"),
    ("application/x-msdownload", r"MZ.[\x00\x01]"),
    ("image/x-icon", r"\x00\x00\x01\x00"),
)

ALL_FORMATS: Formats = _SUBTYPE_FORMATS + COMMON_FORMATS + _ADDITIONAL_FORMATS


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?s:{pattern})"


def detect_type(content: Column | str, formats: Formats = COMMON_FORMATS) -> Column:
    """Return the MIME type of binary content, or ``UNKNOWN_TYPE`` if it is null, empty or unrecognised."""
    header = decode(substring(content, 1, HEADER_BYTES), "ISO-8859-1")
    matches = (
        when(header.rlike(_anchor_pattern(pattern)), mime_type)
        for mime_type, pattern in formats
    )
    return coalesce(*matches, lit(UNKNOWN_TYPE))


def make_type_detector(formats: Formats = COMMON_FORMATS) -> Callable[[bytes], str]:
    """Build a pure Python equivalent of ``detect_type`` for tasks that need the type before starting an upload."""
    compiled_formats = [
        (mime_type, re.compile(_anchor_pattern(pattern).encode()))
        for mime_type, pattern in formats
    ]

    def detect(header: bytes) -> str:
        return next(
            (
                mime_type
                for mime_type, pattern in compiled_formats
                if pattern.match(header, 0, HEADER_BYTES)
            ),
            UNKNOWN_TYPE,
        )

    return detect


def is_queueable(type_column: str) -> Column:
    """Return whether the column's MIME type is supported downstream (PDFs and images). Never null."""
    mime_type = col(type_column)
    return coalesce(
        (mime_type == "application/pdf") | mime_type.startswith("image/"), lit(False)
    )
