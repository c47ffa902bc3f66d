"""DataFrame operators: cleaning steps and general-purpose utilities shared by the analyses."""
