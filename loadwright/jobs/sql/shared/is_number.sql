-- Whether text is a number in plain decimal notation.
regexp_full_match($1, '-?[0-9]{1,12}(\.[0-9]+)?')
