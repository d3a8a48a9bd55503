-- `note` with its ASCII letters lowered and its spaces tidied, as an expression.
trim(regexp_replace(translate(note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' ')
