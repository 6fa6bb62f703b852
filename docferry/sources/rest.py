"""A ``SourceClient`` for REST APIs that use offset pagination and OAuth client credentials."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from http.client import HTTPException, HTTPResponse
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from docferry.sources.calls import NOT_FOUND, ServiceError

CREDENTIALS_ENV_VAR = "DOCFERRY_CREDENTIALS"

_FIELDS = "id,type,name,size,content_type,modified_at"
_UNAUTHORIZED = 401
_CHUNK_BYTES = 4 << 20
_TIMEOUT_SECONDS = 120


class RestClient:
    """Reads ``<base_url>/folders/<id>/items`` and ``<base_url>/files/<id>/content``.

    The token request's form fields (``client_id=...&client_secret=...`` and any others the service requires)
    come from the executor's ``DOCFERRY_CREDENTIALS`` environment variable, so they never appear in a Spark plan.
    Tokens are fetched lazily within the call that needs them, and so are rate-limited and retried with that call.
    """

    def __init__(
        self, base_url: str, token_url: str, send: Callable[..., HTTPResponse] = urlopen
    ):
        self._base_url = base_url.rstrip("/")
        self._token_url = token_url
        self._send = send
        self._token: str | None = None

    def list_page(self, folder_id: str, offset: int, limit: int) -> str:
        query = urlencode({"offset": offset, "limit": limit, "fields": _FIELDS})
        return b"".join(
            self._get(f"folders/{quote(folder_id, safe='')}/items?{query}")
        ).decode(errors="replace")

    def download(self, document_id: str) -> Iterator[bytes]:
        return self._get(f"files/{quote(document_id, safe='')}/content")

    def _get(self, resource: str) -> Iterator[bytes]:
        try:
            response = self._open(self._authorized(resource))
        except ServiceError as error:
            if error.status != _UNAUTHORIZED:
                raise
            self._token = None
            response = self._open(self._authorized(resource))
        with response:
            bytes_received = 0
            try:
                while chunk := response.read(_CHUNK_BYTES):
                    bytes_received += len(chunk)
                    yield chunk
            except HTTPException as error:
                raise ConnectionError("the reply was cut off") from error
            if bytes_received < int(response.headers.get("Content-Length", 0)):
                raise ConnectionError("the reply was cut off")

    def _authorized(self, resource: str) -> Request:
        self._token = self._token or self._new_token()
        request = Request(f"{self._base_url}/{resource}")
        # Downloads redirect to other hosts, which must not receive the token.
        request.add_unredirected_header("Authorization", f"Bearer {self._token}")
        return request

    def _new_token(self) -> str:
        form = f"grant_type=client_credentials&{os.environ[CREDENTIALS_ENV_VAR]}"
        try:
            with self._open(Request(self._token_url, form.encode())) as response:
                return json.load(response)["access_token"]
        except ServiceError as error:
            # Propagating this 404 would wrongly report the requested file as missing.
            if error.status == NOT_FOUND:
                raise ConnectionError("the token URL was not found") from None
            raise

    def _open(self, request: Request) -> HTTPResponse:
        try:
            return self._send(request, timeout=_TIMEOUT_SECONDS)
        except HTTPError as error:
            retry_after = error.headers.get("Retry-After", "")
            raise ServiceError(
                error.code, int(retry_after) if retry_after.isdecimal() else None
            ) from None
