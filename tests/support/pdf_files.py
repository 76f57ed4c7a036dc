"""A minimal PDF writer and a regex-based reference parser for simple, well-formed PDFs."""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

TEXT_FIELD = "/Subtype /Widget /FT /Tx"
SIGNATURE_FIELD = "/Subtype /Widget /FT /Sig"
UNTYPED_FIELD = "/Subtype /Widget"
INHERITING_FIELD = "/Subtype /Widget /Parent 3 0 R"
LINK = "/Subtype /Link"


@dataclass
class Page:
    text: str = ""
    annots: Sequence[str] = ()
    direct_array: bool = False
    direct_members: bool = False
    streams: Sequence[bytes] | None = None
    damaged: bool = False
    extra: str = ""


def make_pdf(
    pages: Sequence[Page | str],
    count: int | None | str = "right",
    flate: bool = False,
    nested: bool = False,
    trailer: str = "",
) -> bytes:
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", b"", b"<< /FT /Btn >>"]

    def add_object(body: str | bytes) -> str:
        objects.append(body.encode() if isinstance(body, str) else body)
        return f"{len(objects)} 0 R"

    def add_stream(data: bytes, damaged: bool) -> str:
        encoded = b"not deflated" if damaged else zlib.compress(data) if flate else data
        filter_entry = " /Filter /FlateDecode" if flate or damaged else ""
        length = add_object(str(len(encoded))) if nested else len(encoded)
        return add_object(
            f"<< /Length {length}{filter_entry} >>\nstream\n".encode()
            + encoded
            + b"\nendstream"
        )

    kids = []
    for page in (Page(page) if isinstance(page, str) else page for page in pages):
        streams = (
            [_make_text_stream(page.text)] if page.streams is None else page.streams
        )
        entries = f"/Contents [{' '.join(add_stream(data, page.damaged) for data in streams)}]"
        if page.annots:
            members = [f"<< {annot} >>" for annot in page.annots]
            array = f"[{' '.join(members if page.direct_members else map(add_object, members))}]"
            entries += f" /Annots {array if page.direct_array else add_object(array)}"
        kids.append(add_object(f"<< /Type /Page {entries} {page.extra}>>"))
    if nested:
        kids = [
            *kids[:1],
            add_object(f"<< /Type /Pages /Kids [{' '.join(kids[1:])}] /Count 99 >>"),
        ]
    count_entry = (
        "" if count is None else f"/Count {len(pages) if count == 'right' else count}"
    )
    objects[1] = f"<< /Type /Pages /Kids [{' '.join(kids)}] {count_entry} >>".encode()

    content = b"%PDF-1.4\n"
    xref = f"xref\n0 {len(objects) + 1}\n0000000000 65535 f \n"
    for object_no, body in enumerate(objects, 1):
        xref += f"{len(content):010d} 00000 n \n"
        content += b"%d 0 obj\n%b\nendobj\n" % (object_no, body)
    footer = (
        f"{xref}trailer\n<< /Root 1 0 R {trailer}>>\nstartxref\n{len(content)}\n%%EOF\n"
    )
    return content + footer.encode()


def _make_text_stream(text: str) -> bytes:
    lines = (re.sub(r"[()\\]", r"\\\g<0>", line) for line in text.splitlines())
    return f"BT\n{' T* '.join(f'({line}) Tj' for line in lines)}\nET".encode("cp1252")


def read_pdf(content: bytes | None) -> dict:
    """Parse a PDF into a dict of failure ``reason``, declared page ``count`` and ``pages``.

    Each page is a ``(text, annots_indirect, annots)`` tuple.
    """
    if not (content or b"").startswith(b"%PDF-"):
        return {"reason": "not_pdf", "count": None, "pages": None}
    if b"startxref" not in content or b"/Encrypt" in content:
        reason = "encrypted" if b"startxref" in content else "broken"
        return {"reason": reason, "count": None, "pages": None}
    objects = dict(re.findall(rb"(?ms)^(\d+) 0 obj\n(.*?)\nendobj$", content))

    def get_entry(body: bytes, name: bytes) -> bytes:
        match = re.search(rb"/%b (\[(?:<<.*?>>|[^\]])*\]|\d+ 0 R|/?-?\w+)" % name, body)
        return match[1] if match else b""

    def resolve_refs(value: bytes) -> list[bytes]:
        return [objects[object_no] for object_no in re.findall(rb"(\d+) 0 R", value)]

    def collect_pages(node: bytes) -> list[bytes]:
        if get_entry(node, b"Type") == b"/Page":
            return [node]
        return [
            leaf
            for kid in resolve_refs(get_entry(node, b"Kids"))
            for leaf in collect_pages(kid)
        ]

    def parse_annotation(member: bytes) -> tuple:
        is_indirect = member.endswith(b"R")
        body = resolve_refs(member)[0] if is_indirect else member
        parent = b"".join(resolve_refs(get_entry(body, b"Parent")))
        names = (
            get_entry(body, b"Subtype"),
            get_entry(body, b"FT"),
            get_entry(parent, b"FT"),
        )
        return is_indirect, *(name[1:].decode() or None for name in names)

    def parse_page(body: bytes) -> tuple:
        array = get_entry(body, b"Annots")
        is_indirect = array.endswith(b"R")
        members = re.findall(
            rb"<<.*?>>|\d+ 0 R", resolve_refs(array)[0] if is_indirect else array
        )
        return (
            _text(resolve_refs(get_entry(body, b"Contents"))),
            is_indirect,
            list(map(parse_annotation, members)),
        )

    root = resolve_refs(
        get_entry(resolve_refs(get_entry(content, b"Root"))[0], b"Pages")
    )[0]
    count = get_entry(root, b"Count")
    pages = list(map(parse_page, collect_pages(root)))
    return {"reason": None, "count": int(count) if count else None, "pages": pages}


def _text(streams: list[bytes]) -> str | None:
    string_pattern = rb"\((?:\\.|[^\\)])*\)|<[0-9A-Fa-f]*>"
    lines = []
    for stream in streams:
        header, data = stream.removesuffix(b"\nendstream").split(b"\nstream\n", 1)
        try:
            data = zlib.decompress(data) if b"Flate" in header else data
        except zlib.error:
            return None
        for text_op in re.findall(
            rb"(?:%b) Tj|\[(?:%b|[-\d ])*\] TJ" % (string_pattern, string_pattern), data
        ):
            lines.append(
                b"".join(map(_parse_pdf_string, re.findall(string_pattern, text_op)))
            )
    return b"\n".join(lines).decode("cp1252")


def _parse_pdf_string(string: bytes) -> bytes:
    if string.startswith(b"<"):
        return bytes.fromhex(string[1:-1].decode())
    return re.sub(
        rb"\\(?:(\d{3})|(.))", lambda m: m[2] or bytes([int(m[1], 8)]), string[1:-1]
    )
