"""Codebooks of the microdata: integer or letter codes and the text they stand for.

Labels are output data, so their spelling, accents and case are kept exactly as published in
the microdata dictionaries, including the misspelt ``ESTRAGEIRA(O)``.
"""

from __future__ import annotations

# Exam race/colour codes (tp_cor_raca).
RACE_LABELS = {0: "N DECLARADO", 1: "BRANCA", 2: "PRETA", 3: "PARDA", 4: "AMARELA", 5: "INDIGENA"}

# Exam marital status codes (tp_estado_civil).
MARITAL_LABELS = {0: "N INFORMADO", 1: "SOLTEIRA(O)", 2: "CASADO", 3: "DIVORCIADO", 4: "VIÚVA(O)"}

# Exam nationality codes (tp_nacionalidade).
NATIONALITY_LABELS = {
    0: "N INFORMADO",
    1: "BRASILEIRA(O)",
    2: "BRASILEIRA(O) NATURALIZADO",
    3: "ESTRAGEIRA(O)",
    4: "BRASILEIRA(O) NATA(O), NASCIDA(O) NO EXTERIOR",
}

# Exam secondary-school status codes (tp_st_conclusao).
SCHOOL_STATUS_LABELS = {
    1: "CONCLUIU ENS. MEDIO",
    2: "CURSANDO ENS. MEDIO E CONCLUSÃO EM 2019",
    3: "CURSANDO ENS. MEDIO E CONCLUSÃO APÓS 2019",
    4: "NÃO CONCLUI E NÃO ESTOU CURSANDO ENS. MEDIO",
}

# Exam completion-year codes (tp_ano_concluiu): codes 1 to 12 count years back from 2019.
COMPLETION_YEAR_LABELS = {
    0: "NÃO INFORMADO",
    1: "2018", 2: "2017", 3: "2016", 4: "2015", 5: "2014", 6: "2013",
    7: "2012", 8: "2011", 9: "2010", 10: "2009", 11: "2008", 12: "2007",
    13: "Antes de 2006",
}

# Exam school administration codes (tp_dependencia_adm_esc).
SCHOOL_ADMIN_LABELS = {1: "FEDERAL", 2: "ESTADUAL", 3: "MUNICIPAL", 4: "PRIVADA"}

# Exam school location codes (tp_localizacao_esc).
SCHOOL_LOCATION_LABELS = {1: "URBANA", 2: "RURAL"}

# The seven exam labels: (code column, label column, codebook, label for unknown or NULL codes).
EXAM_LABELS = [
    ("tp_cor_raca", "nm_cor_raca", RACE_LABELS, None),
    ("tp_estado_civil", "nm_estado_civil", MARITAL_LABELS, None),
    ("tp_nacionalidade", "nm_nacionalidade", NATIONALITY_LABELS, None),
    ("tp_st_conclusao", "nm_situacao_ens_medio", SCHOOL_STATUS_LABELS, None),
    ("tp_ano_concluiu", "nm_ano_conclusao", COMPLETION_YEAR_LABELS, None),
    ("tp_dependencia_adm_esc", "nm_dependencia_adm_esc", SCHOOL_ADMIN_LABELS, None),
    ("tp_localizacao_esc", "nm_localizacao_esc", SCHOOL_LOCATION_LABELS, "N/A"),
]

# Exam columns not needed downstream: answer strings, answer keys, booklet codes and q004.
EXAM_DROP_LIST = [
    "tx_respostas_cn", "tx_respostas_ch", "tx_respostas_lc", "tx_respostas_mt",
    "tx_gabarito_cn", "tx_gabarito_ch", "tx_gabarito_lc", "tx_gabarito_mt",
    "co_prova_cn", "co_prova_ch", "co_prova_lc", "co_prova_mt",
    "q004",
]

# Student questionnaire item QE_I01 (marital status) letters and their labels.
MARITAL_STATUS_RECODE = {
    "A": "Solteiro", "B": "Casado", "C": "Separado", "D": "Viuvo", "E": "Outro",
}

# Student questionnaire item QE_I02 (colour) letters and their labels; F ("prefer not to say")
# and a lone space both become the empty string.
COLOUR_RECODE = {
    "A": "Branca", "B": "Preta", "C": "Amarela", "D": "Parda", "E": "Indigena", "F": "", " ": "",
}

# The eleven student analysis columns, in output order.
STUDENT_ANALYSIS_COLUMNS = [
    "co_grupo", "tp_sexo", "nu_idade", "nt_ger", "nt_fg", "nt_ce",
    "qe_i01", "qe_i02", "qe_i04", "qe_i05", "qe_i08",
]

# Student scores written with a decimal comma.
STUDENT_SCORE_COLUMNS = ["nt_ger", "nt_fg", "nt_ce"]

# Terms tracked in the post stream, in their canonical spelling.
TRACKED_TERMS = ["DisneyPlus", "Disney+", "Pixar", "Avengers", "StarWars"]
