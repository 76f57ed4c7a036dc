"""A minimal PDF parser that processes one file at a time inside Spark tasks.

It supports a subset of ISO 32000-1: classic xref tables, uncompressed or Flate content streams,
single-byte WinAnsi text and annotations. Anything else raises a descriptive error, and no repair is
attempted. Jobs accept any other class that implements the public interface of :class:`PlainPdf`.
"""

import re
import zlib

PDF_HEADER = b"%PDF-"
# Decompress streams in chunks so that a timeout can interrupt a very large one.
_CHUNK_BYTES = 1 << 16

_REGULAR_CHAR = r"[^\0\s()<>\[\]{}/%]"
_COMMENT = r"%[^\r\n]*+"
# A literal string without nested parentheses, or a hexadecimal string.
_STRING = r"\((?:[^()\\]++|\\.)*+\)|<[\dA-Fa-f\s]*+>"
_OPERAND = rf"{_STRING}|\[(?:[^\[\]()<>]++|{_STRING})*+\]"

_OBJECT_TOKEN = re.compile(
    rf"""(?:[\0\s]++|{_COMMENT})*+(?:
        /(?P<name>{_REGULAR_CHAR}*+)
      | (?P<pointer>\d++)\s++\d++\s++R
      | (?P<number>[+-]?\d++)(?!{_REGULAR_CHAR})
      | (?P<unused>\[\d[\d\s.]*+\]|[+-]?\d*+\.\d*+|true|false|null|{_STRING})
      | (?P<nested>\()
      | (?P<open><<|\[)
      | (?P<close>>>|\])
      | (?P<keyword>{_REGULAR_CHAR}*+)
    )""".encode(),
    re.S | re.X,
)
# Matches a text-showing operation, a line start, an ignored token, or malformed content.
_CONTENT_TOKEN = re.compile(
    rf"""[\0\s\d.+-]*+(?:
        ({_OPERAND})\s*+(Tj|TJ|'|")
      | (BT|Td|TD|Tm|T\*)(?!{_REGULAR_CHAR})
      | ID\s.*?\sEI(?!\S) | /{_REGULAR_CHAR}*+ | (?!T[jJ]){_REGULAR_CHAR}++ | << | >> | {_OPERAND} | {_COMMENT}
      | (.+|\Z)
    )""".encode(),
    re.S | re.X,
)
_STRING_RE = re.compile(_STRING.encode(), re.S)
_STRING_DELIMITER = re.compile(rb"\\.|([()])", re.S)
_SKIP_TO_STRING = re.compile(
    rf"(?:\bID\s.*?\sEI(?!\S)|{_COMMENT}|[^(])*+(?=\()".encode(), re.S
)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.S)
_ESCAPE_MAP = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    None: b"",
}
_XREF_START = re.compile(rb"startxref\s+(\d+)")
_XREF_LINE = re.compile(rb"\s*(\d+) +\d+(?: +([nf]))?")
_OBJECT_START = re.compile(rb"\s*(\d+)\s+\d+\s+obj")
_STREAM_END = re.compile(rb"\s*endstream")
_PARSE_ERRORS = (ValueError, LookupError, TypeError)


class _IndirectRef(int):
    """A reference to an indirect object, stored as its object number."""


class PlainPdf:
    """A parsed PDF. The constructor raises if the xref table, trailer or page tree is invalid."""

    encrypted: bool
    declared_pages: int | None
    page_count: int

    def __init__(self, content: bytes):
        self._content = content
        self._starts: dict[int, int | None] = {}
        self._objects: dict[int, tuple] = {}
        trailer = self._read_xref_tables()
        root = self._resolve(self._resolve(trailer["Root"])["Pages"])
        self._pages = self._walk_page_tree(root)
        count = self._resolve(root.get("Count"))
        self.encrypted = trailer.get("Encrypt") is not None
        self.declared_pages = count if type(count) is int else None
        self.page_count = len(self._pages)

    def annotations(self, page_no: int) -> tuple[bool, list[tuple]]:
        """Return whether the page's Annots array is indirect, and its ``ANNOTS_TYPE`` tuples.

        A malformed entry gives an all-null tuple, and a malformed array gives a single such tuple.
        """
        annots = self._pages[page_no - 1].get("Annots")
        try:
            entries = self._resolve(annots)
        except _PARSE_ERRORS:
            entries = [annots]
        parsed = map(self._annotation, entries if isinstance(entries, list) else [])
        return isinstance(annots, _IndirectRef), [annot for annot in parsed if annot]

    def text(self, page_no: int) -> str:
        """Extract a page's text as newline-separated lines. Raises if extraction fails."""
        page = self._pages[page_no - 1]
        for font in self._resources(page, "Font"):
            encoding = self._resolve(font.get("Encoding"))
            if font.get("Subtype") == "Type0" or encoding not in (
                None,
                "WinAnsiEncoding",
            ):
                raise ValueError("only single-byte WinAnsi fonts are supported")
        if any(
            xobject.get("Subtype") == "Form"
            for xobject in self._resources(page, "XObject")
        ):
            raise ValueError("form XObjects are not supported")
        contents = self._resolve(page.get("Contents")) or []
        streams = contents if isinstance(contents, list) else [page["Contents"]]
        return _extract_text(b"\n".join(map(self._stream, streams)))

    def _annotation(self, entry) -> tuple | None:
        try:
            if not isinstance(annot := self._resolve(entry), dict):
                return None
            parent = self._dictionary(annot.get("Parent"))
            names = map(
                self._name, (annot.get("Subtype"), annot.get("FT"), parent.get("FT"))
            )
            return isinstance(entry, _IndirectRef), *names
        except _PARSE_ERRORS:
            return None, None, None, None

    def _resources(self, page: dict, resource_type: str) -> list[dict]:
        resources_by_name = self._dictionary(
            self._dictionary(page["Resources"]).get(resource_type)
        )
        return [self._dictionary(resource) for resource in resources_by_name.values()]

    def _read_xref_tables(self) -> dict:
        content = self._content
        if not (startxref := _XREF_START.match(content, content.rfind(b"startxref"))):
            raise ValueError("the file ends before its xref table")
        offset, trailers = int(startxref[1]), {}
        while offset is not None and offset not in trailers:
            if not content.startswith(b"xref", offset):
                raise ValueError("no classic xref table at the stated offset")
            pos, object_no = offset + len(b"xref"), 0
            while line := _XREF_LINE.match(content, pos):
                pos = line.end()
                value = int(line[1])
                entry_type = line[2]
                if entry_type and object_no not in self._starts:
                    self._starts[object_no] = (
                        self._body(object_no, value) if entry_type == b"n" else None
                    )
                object_no = object_no + 1 if entry_type else value
            _, keyword, pos = _read_values(content, pos)
            if keyword != b"trailer":
                raise ValueError("the xref table has no trailer")
            trailers[offset] = _read_values(content, pos)[0][0]
            offset = trailers[offset].get("Prev")
        return next(iter(trailers.values()))

    def _body(self, object_no: int, offset: int) -> int:
        header = _OBJECT_START.match(self._content, offset)
        if not header or int(header[1]) != object_no:
            raise ValueError(f"object {object_no} is not where the xref table says")
        return header.end()

    def _walk_page_tree(self, root: dict) -> list[dict]:
        pages, visited, stack = [], set(), [(root, None)]
        while stack:
            node, inherited_resources = stack.pop()
            if id(node) in visited or node.get("Type") not in ("Page", "Pages"):
                raise ValueError("the page tree holds a loop or a stray object")
            visited.add(id(node))
            resources = node.setdefault("Resources", inherited_resources)
            if node["Type"] == "Page":
                pages.append(node)
            else:
                kids = reversed(self._resolve(node["Kids"]))
                stack.extend((self._dictionary(kid), resources) for kid in kids)
        return pages

    def _stream(self, ref: _IndirectRef) -> bytes:
        stream_dict = self._resolve(ref)
        _, keyword, pos = self._objects[ref]
        start = pos + (2 if self._content.startswith(b"\r\n", pos) else 1)
        end = start + self._resolve(stream_dict["Length"])
        if keyword != b"stream" or not _STREAM_END.match(self._content, end):
            raise ValueError("the stream does not end at its stated length")
        filters = self._resolve(stream_dict.get("Filter"))
        if not filters:
            return self._content[start:end]
        if filters not in ("FlateDecode", ["FlateDecode"]):
            raise ValueError(f"the filter {filters} is not supported")
        decompressor = zlib.decompressobj()
        offsets = range(start, end, _CHUNK_BYTES)
        chunks = (
            self._content[offset : min(offset + _CHUNK_BYTES, end)]
            for offset in offsets
        )
        decompressed = b"".join(decompressor.decompress(chunk) for chunk in chunks)
        if not decompressor.eof:
            raise ValueError("the compressed stream is cut off")
        return decompressed

    def _resolve(self, value):
        if not isinstance(value, _IndirectRef):
            return value
        if value not in self._objects:
            if self._starts.get(value) is None:
                return None
            self._objects[value] = _read_values(self._content, self._starts[value])
        return self._objects[value][0][0]

    def _dictionary(self, value) -> dict:
        return value if isinstance(value := self._resolve(value), dict) else {}

    def _name(self, value) -> str | None:
        return value if isinstance(value := self._resolve(value), str) else None


def _extract_text(stream: bytes) -> str:
    try:
        return _interpret_content_stream(stream)
    except ValueError:
        return _interpret_content_stream(_escape_nested_parens(stream))


def _escape_nested_parens(stream: bytes) -> bytes:
    """Escape the parentheses inside a content stream's literal strings, at any nesting depth."""
    parts, pos = [], 0
    while prefix := _SKIP_TO_STRING.match(stream, pos):
        pos = _find_string_end(stream, prefix.end())
        body = stream[prefix.end() + 1 : pos - 1]
        escaped = _STRING_DELIMITER.sub(
            lambda match: b"\\" + match[1] if match[1] else match[0], body
        )
        parts += [prefix[0], b"(", escaped, b")"]
    return b"".join([*parts, stream[pos:]])


def _find_string_end(data: bytes, start: int) -> int:
    depth = 0
    for match in _STRING_DELIMITER.finditer(data, start):
        depth += {b"(": 1, b")": -1, None: 0}[match[1]]
        if not depth:
            return match.end()
    raise ValueError(f"the string at byte {start} never ends")


def _interpret_content_stream(stream: bytes) -> str:
    parts, pending_newline = [], False
    for text_operand, operator, line_start, malformed in _CONTENT_TOKEN.findall(stream):
        if text_operand:
            if parts and (pending_newline or operator in b"'\""):
                parts.append(b"\n")
            strings = (
                _STRING_RE.findall(text_operand)
                if text_operand.startswith(b"[")
                else [text_operand]
            )
            parts.extend(map(_decode_string, strings))
            pending_newline = False
        elif line_start:
            pending_newline = True
        elif malformed:
            raise ValueError(f"bad page content at {malformed[:20]!r}")
    return b"".join(parts).decode("cp1252", "replace")


def _read_values(data: bytes, pos: int) -> tuple[list, bytes, int]:
    """Parse values up to the next keyword. Return the values, the keyword and the offset after it.

    Strings, coordinates and booleans do not affect the file structure and are parsed as ``None``.
    """
    values, stack = [], []
    while token := _OBJECT_TOKEN.match(data, pos):
        kind, pos = token.lastgroup, token.end()
        if kind == "name":
            values.append(token[kind].decode("latin-1"))
        elif kind == "pointer":
            values.append(_IndirectRef(token[kind]))
        elif kind == "number":
            values.append(int(token[kind]))
        elif kind == "open":
            stack.append(values)
            values = []
        elif kind == "close":
            items, values = values, stack.pop()
            values.append(
                items if token[kind] == b"]" else dict(zip(items[::2], items[1::2]))
            )
        elif kind == "unused":
            values.append(None)
        elif kind == "nested":
            values.append(None)
            pos = _find_string_end(data, token.start(kind))
        elif token[kind] and not stack:
            return values, token[kind], token.end()
        else:
            break
    raise ValueError(f"bad syntax in the object at byte {pos}")


def _decode_string(string: bytes) -> bytes:
    body = string[1:-1]
    if string.startswith(b"("):
        return _ESCAPE.sub(_unescape, body) if b"\\" in body else body
    hex_digits = b"".join(body.split()).decode()
    return bytes.fromhex(hex_digits + "0" * (len(hex_digits) % 2))


def _unescape(escape: re.Match) -> bytes:
    octal, char = escape.groups()
    return bytes([int(octal, 8) & 0xFF]) if octal else _ESCAPE_MAP.get(char, char)
