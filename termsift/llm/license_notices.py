"""Licence phrases and notices that the licence scan knows, as plain text."""

#: Phrase and the label of every text that holds it.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

#: Label, text of a notice, and the phrases without which a text doesn't carry that licence.
NOTICES = [
    ("mit", "Released under the MIT License.", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
     ["permission is hereby granted", "without restriction"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0.", ["apache license", "2 0"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", ["source and binary forms", "conditions are met"]),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted", ["copy modify and distribute", "with or without fee"]),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2.",
     ["gnu general public license", "version 2"]),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3.",
     ["gnu general public license", "version 3"]),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License.", ["lesser general public license"]),
    ("agpl", "This program is licensed under the GNU Affero General Public License.", ["affero general public license"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
     ["mozilla public license"]),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
     ["creative commons attribution 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", ["cc by sa"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", ["cc by nc"]),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0.", ["cc by nd"]),
    ("cc0", "The author has dedicated the work to the public domain by waiving all of their rights to the work "
            "worldwide under copyright law", ["public domain", "waiving all"]),
    ("unlicense", "This is free and unencumbered software released into the public domain.",
     ["free and unencumbered software"]),
]
