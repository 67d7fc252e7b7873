"""Sheet layouts, column roles and report labels.

The headers and labels below are the texts the desks use in their
spreadsheets and reports; they must match exactly.
"""

from __future__ import annotations

# Header cells A to I of a document list (the layout the ledger is built from).
LIST_LAYOUT = ("預り日", "患者ID", "文書名", "担当者名", "診療科", "医師名", "備考", "医師依頼日", "メモ")

# Header cells A to I of a sheet in the report layout (no doctor column).
REPORT_LAYOUT = ("預り日", "患者ID", "患者名", "文書名", "診療科", "依頼医師名", "依頼部署", "医師依頼日", "担当者名")

# Raw cell columns of the scanned sheet table, A to I.
CELL_COLUMNS = ("cell_a", "cell_b", "cell_c", "cell_d", "cell_e", "cell_f", "cell_g", "cell_h", "cell_i")

# Ledger role of each cell of the list layout, A to I.
LIST_ROLES = ("received", "patient_id", "document_name", "staff", "department", "doctor", "remarks", "request", "memo")

# Role of each cell of the report layout, A to I.
REPORT_ROLES = (
    "received", "patient_id", "patient_name", "document_name", "department",
    "requesting_doctor", "requesting_unit", "request", "staff",
)

# Label of the total row and of the total column ("total").
TOTAL_LABEL = "合計"

# Header of the staff column of a report sheet ("name").
NAME_LABEL = "氏名"

# Report title prefix ("number of medical documents prepared").
TITLE_PREFIX = "医療文書作成件数"

# Shown for each end of a period without any dated row ("none").
NO_DATE_LABEL = "該当なし"

# Range label of a period without any dated row.
NO_DATA_RANGE = "no_data"

# Columns that identify one document in the ledger; nulls compare equal.
MERGE_KEY = ("received_date", "received_raw", "patient_id", "document_name", "department", "doctor")

# Key of report-layout sheets, which have no doctor column.
REPORT_LAYOUT_KEY = ("received_date", "received_raw", "patient_id", "document_name", "department")

# Payload columns of a merged ledger row, in output order.
LEDGER_COLUMNS = (
    "received_date", "received_raw", "patient_id", "document_name", "staff", "department",
    "doctor", "remarks", "request_date", "request_raw", "memo",
)

# Provenance columns: where the surviving row came from.
ORIGIN_COLUMNS = ("origin", "source_file", "row_no", "ledger_row")

MERGED_COLUMNS = LEDGER_COLUMNS + ORIGIN_COLUMNS

# Text columns of the stored ledger table.
STORED_TEXT_COLUMNS = (
    "received_date", "patient_id", "document_name", "staff", "department",
    "doctor", "remarks", "request_date", "memo",
)
