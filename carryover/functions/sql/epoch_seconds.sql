-- Time text as epoch seconds, or null if it is unreadable.
CASE WHEN regexp_full_match(
              translate($argument, 'TZ', ''),
              '[0-9]{4}-[0-9]{2}-[0-9]{2} ?([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          AND NOT starts_with(translate($argument, 'TZ', ''), '0000')
     THEN epoch(try_strptime(translate($argument, 'TZ ', ''), '%Y-%m-%d%H:%M:%S'))::BIGINT
END
