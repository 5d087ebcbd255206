SELECT * FROM members AS m("Medlemsnummer", "Fornavn", "Etternavn", "Fødselsdato", "Kjønn", "Medlemstype",
    "Gateadresse", "Postnummer", "Poststed")
