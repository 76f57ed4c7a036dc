"""Schema and status constants for scrape records."""

# Values of ``dl_status``. ``scrape_status`` uses the first two.
SUCCESS = "Success"
FAILED = "Failed"
NOT_A_PDF = "Not a PDF"
ERROR = "Error"
DOWNLOAD_STATUSES = (SUCCESS, FAILED, NOT_A_PDF, ERROR)

# Values of ``is_fillable``.
FILLABLE = "Fillable PDF."
NOT_FILLABLE = "Not a fillable PDF."
CHECK_FAILED = "Fillable Check: Failed"

# The columns of a result file, in order.
RECORD_FIELDS = (
    "pdf_id",
    "from_page",
    "pdf_url",
    "dl_status",
    "scrape_status",
    "num_pages",
    "num_pages_scraped",
    "is_fillable",
    "text",
    "nlp",
)

MENTIONS_TYPE = "array<struct<text:string,ner:string,char_begin:int,char_end:int>>"
ANNOTS_TYPE = "array<struct<indirect:boolean,subtype:string,field_type:string,parent_field_type:string>>"
