-- The outcomes of each direction, in report order.
SELECT * FROM (VALUES
    ('add', 'belowlimit', 1, 'usage is below the add threshold'),
    ('add', 'blacklisted', 2, 'the blacklist names the item'),
    ('add', 'belowsubscribedprojects', 3, 'too few sites use the item'),
    ('add', 'itemnotexists', 4, 'there is no such item'),
    ('add', 'itemisredirect', 5, 'the item redirects to another'),
    ('add', 'itemhassomeprotection', 6, 'the page has a restriction already'),
    ('add', 'couldntchangetosemiprotection', 7, 'the add would not give the intended restriction'),
    ('add', 'savefailed', 8, 'the site refused the write'),
    ('add', 'successful', 9, 'protection added'),
    ('lift', 'overlimit', 1, 'usage reaches the add threshold'),
    ('lift', 'notwhitelisted', 2, 'the protection is not the job''s to lift'),
    ('lift', 'itemnotexists', 3, 'there is no such item'),
    ('lift', 'itemisredirect', 4, 'the item redirects to another'),
    ('lift', 'itemisnotsemiprotected', 5,
        'the page''s restrictions are not just the one that the job sets'),
    ('lift', 'couldntremoveprotection', 6, 'the lift would leave a restriction behind'),
    ('lift', 'savefailed', 7, 'the site refused the write'),
    ('lift', 'successful', 8, 'protection lifted')
) AS declared (direction, outcome, ordinal, label)
