SELECT incident_id, incident_date, notification_date, time_notification, type_incident,
       how_hear, how_notified, did_staff_respond, num_individuals, num_deceased
FROM critical_incidents WHERE notification_date BETWEEN ${t1} AND ${t2}
