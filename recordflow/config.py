"""Fixed names and lists shared by the jobs."""

# The 21 header names of a raw ticket drop, in the order the loader expects them.
DROP_HEADER = [
    "id_infraccion", "fecha_infraccion", "ao_infraccion", "mes", "categoria",
    "articulo", "fraccion", "inciso", "parrafo", "placa", "Color",
    "marca_general", "marca", "submarca", "en_la_calle", "entre_calle",
    "y_calle", "colonia", "alcaldia", "longitud", "latitud",
]

# Substring a drop file name must hold to be a ticket drop.
DROP_KEYWORD = "infracciones_infracciones_transito"

# Columns of the loaded ticket table, in table order.
TICKET_COLUMNS = [
    "id_infraccion", "fecha_infraccion", "anio_infraccion", "mes", "categoria",
    "articulo", "fraccion", "inciso", "parrafo", "placa", "color",
    "marca_general", "submarca", "calle1", "calle2", "calle3", "colonia",
    "alcaldia", "longitud", "latitud", "source_file", "loaded_at",
]

# The 15 free-text columns that cleaning normalises and may impute.
TEXT_COLUMNS = [
    "mes", "categoria", "articulo", "fraccion", "inciso", "parrafo", "placa",
    "color", "marca_general", "submarca", "calle1", "calle2", "calle3",
    "colonia", "alcaldia",
]

# The eight categorical model inputs, in feature order.
MODEL_INPUTS = [
    "mes", "color", "marca_general", "calle1", "calle2", "calle3", "colonia",
    "alcaldia",
]

# Spanish month names, January first, upper case without accents.
SPANISH_MONTHS = [
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
    "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
]

# Production mode-imputation threshold (inclusive) and the notebook's stricter rule.
IMPUTE_MAX_NULL_SHARE = 0.7
NOTEBOOK_MAX_NULL_SHARE = 0.6

# Split seed and the two thresholds on the first 8 hex digits of md5('20:' + id).
SPLIT_SEED = 20
SPLIT_80_THRESHOLD = "cccccccd"
SPLIT_70_THRESHOLD = "b3333333"

# Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088

# Plates that stand for "no plate".
PLATE_PLACEHOLDERS = ["SIN PLACA", "S/P", "PERMISO"]
