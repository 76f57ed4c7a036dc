"""Detect fillable pages and documents from their PDF annotations.

The default rule checks every annotation. The legacy rule used by earlier runs checks only the
first one and can fail; it is retained so that new records can be compared with old ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomill.functions.columns import let
from foliomill.records import CHECK_FAILED, FILLABLE, NOT_FILLABLE

WIDGET_SUBTYPE = "Widget"
# Input field types: text, choice and button. A signature field alone does not count as a form.
INPUT_FIELD_TYPES = ("Tx", "Ch", "Btn")


def get_widget_type(annot: Column) -> Column:
    """Return a widget's own or inherited field type, or null for other annotations."""
    field_type = F.coalesce(annot["field_type"], annot["parent_field_type"])
    return F.when(annot["subtype"] == WIDGET_SUBTYPE, field_type)


def count_widgets(annots: Column | str, field_type: str) -> Column:
    """Count the widgets on a page that have the given field type."""
    widgets = F.filter(annots, lambda annot: get_widget_type(annot) == field_type)
    return F.coalesce(F.array_size(widgets), F.lit(0))


def is_fillable_page(annots: Column | str) -> Column:
    """Return true if any annotation on the page is an input field. Never null."""
    has_input_field = F.exists(
        annots, lambda annot: get_widget_type(annot).isin(*INPUT_FIELD_TYPES)
    )
    return F.coalesce(has_input_field, F.lit(False))


def is_fillable_page_legacy(annots_indirect: Column, annots: Column) -> Column:
    """Classify a page by the first annotation of an indirect array; null if the check fails.

    The check fails on a direct annotation and on a widget without its own field type.
    """

    def check_annotation(first_annot: Column) -> Column:
        is_input_field = first_annot["field_type"].isin(*INPUT_FIELD_TYPES)
        is_fillable = F.when(
            first_annot["indirect"],
            first_annot["subtype"].eqNullSafe(WIDGET_SUBTYPE) & is_input_field,
        )
        return F.when(annots_indirect & first_annot.isNotNull(), is_fillable).otherwise(
            False
        )

    return let(F.get(F.array_compact(annots), 0), check_annotation)


def verdict(fillable: Column) -> Column:
    """Map a nullable boolean to a record's ``is_fillable`` label; null means the check failed."""
    return (
        F.when(fillable, FILLABLE).when(~fillable, NOT_FILLABLE).otherwise(CHECK_FAILED)
    )


def is_fillable_document(pages: Column, legacy: bool = False) -> Column:
    """Return the ``is_fillable`` label for an ordered array of ``(annots_indirect, annots)``.

    Null input means the document is unreadable. With ``legacy``, the first page that is fillable
    or fails the check determines the result.
    """
    if not legacy:
        return let(
            F.exists(pages, lambda page: is_fillable_page(page["annots"])), verdict
        )

    def merge_page(acc: Column, page: Column) -> Column:
        is_fillable = is_fillable_page_legacy(page["annots_indirect"], page["annots"])
        return F.when(~acc, is_fillable).otherwise(acc)

    return let(F.aggregate(pages, F.lit(False), merge_page), verdict)
